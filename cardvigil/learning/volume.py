"""Hourly transaction volume forecast, used as a baseline to detect incomplete deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, try_divide

from cardvigil.functions.times import HOUR, day_of, floor_time, moment, plus_seconds
from cardvigil.storage.scratch import pin

HOURS_PER_WEEK = 7 * 24


def forecast_hourly_volume(transactions: DataFrame, week_start: datetime) -> DataFrame:
    """Return actual and expected row counts for each hour of the week from ``week_start``.

    The forecast is the weekday's mean total times the hour's share of daily volume, both estimated
    from earlier rows. Pooling the hourly distribution over all days makes it far less noisy than
    last week's counts. Days with no rows are treated as missed deliveries and don't lower the mean.
    """
    counts_df = transactions.groupBy(
        floor_time("trans_date", HOUR).alias("hour_start")
    ).count()
    counts_df = pin(
        counts_df.withColumnRenamed("count", "actual_rows"), "hourly-counts"
    )
    history_df = counts_df.where(col("hour_start") < moment(week_start))
    weekday = F.weekday("hour_start").alias("weekday")
    hour = F.hour("hour_start").alias("hour")

    row_count = F.sum("actual_rows")
    daily_mean = try_divide(row_count, count_distinct(day_of("hour_start")))
    weekday_means_df = history_df.groupBy(weekday).agg(daily_mean.alias("level"))
    hourly_totals_df = history_df.groupBy(hour).agg(row_count.alias("hour_rows"))
    total_rows, global_daily_mean = history_df.agg(row_count, daily_mean).first()
    expected_rows = (
        coalesce("level", lit(global_daily_mean)) * col("hour_rows") / (total_rows or 1)
    )

    hour_start = plus_seconds(moment(week_start), col("id") * HOUR).alias("hour_start")
    return (
        transactions.sparkSession.range(HOURS_PER_WEEK)
        .select(hour_start)
        .select("hour_start", weekday, hour)
        .join(counts_df, "hour_start", "left")
        .join(weekday_means_df, "weekday", "left")
        .join(hourly_totals_df, "hour", "left")
        .select("hour_start", "actual_rows", expected_rows.alias("expected_rows"))
        .fillna(0)
    )
