"""Fraud event summaries for risk managers and investigators."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    grouping,
    isnotnull,
    lag,
    lit,
    row_number,
    when,
)

from cardvigil.fraud.rules import AMOUNT_GUESSING, DIFFERENT_CITIES
from cardvigil.functions.measures import null_as_false, sum_successful_amounts
from cardvigil.functions.times import calendar_day, day_of
from cardvigil.operators.frames import union_by_name
from cardvigil.operators.skew import lookup_join
from cardvigil.storage.scratch import pin

EVENT_KEY = ["event_dt", "passport_num", "event_type"]


def summarize_events(cases: DataFrame) -> DataFrame:
    """Roll up events by day, rule and city. ``grain`` identifies each row's aggregation level."""
    grain = (
        when(grouping("terminal_city") == 0, "city")
        .when(grouping("event_type") == 0, "type")
        .when(grouping("event_day") == 0, "day")
        .otherwise("total")
    )
    rollup_columns = ["event_day", "event_type", "terminal_city"]
    return (
        cases.withColumn("event_day", day_of("event_dt"))
        .rollup(*rollup_columns)
        .agg(
            grain.alias("grain"),
            count("*").alias("events"),
            count_distinct("client_id").alias("clients"),
            count_distinct("card_num").alias("cards"),
            sum_successful_amounts().alias("success_amt"),
        )
        .select("grain", *rollup_columns, "events", "clients", "cards", "success_amt")
    )


def find_alert_episodes(cases: DataFrame, latest_day: date | None) -> DataFrame:
    """Find runs of consecutive days on which a client violated the same rule."""
    alert_keys = ["client_id", "event_type"]
    daily_counts = cases.groupBy(
        *alert_keys, day_of("event_dt").alias("day"), "card_num"
    ).count()
    daily_counts = pin(daily_counts, "alert-days")

    # Each window partition has one row per calendar day, however many events a client has.
    day_window = Window.partitionBy(*alert_keys).orderBy("day")
    is_consecutive = null_as_false(datediff("day", lag("day").over(day_window)) == 1)
    episodes = (
        daily_counts.select(*alert_keys, "day")
        .distinct()
        .withColumn("continues", is_consecutive)
        .select(
            *alert_keys,
            "day",
            count_if(~col("continues")).over(day_window).alias("episode_no"),
        )
    )
    return (
        lookup_join(daily_counts, episodes, [*alert_keys, "day"], "inner")
        .groupBy(*alert_keys, "episode_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("count").alias("events"),
            count_distinct("card_num").alias("cards"),
        )
        .select(
            *[*alert_keys, "first_day", "last_day", "events", "cards"],
            col("episode_no").cast("int"),
            null_as_false(col("last_day") == calendar_day(latest_day)).alias("ongoing"),
        )
    )


def find_terminal_hotspots(cases: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each city's top terminals by number of distinct cards that violated a card rule."""
    rank_window = Window.partitionBy("terminal_city").orderBy(
        desc("cards"), desc("events"), "terminal"
    )
    return (
        cases.where(col("event_type").isin(DIFFERENT_CITIES, AMOUNT_GUESSING))
        .where(isnotnull("terminal_city"))
        .groupBy("terminal_city", "terminal")
        .agg(
            count_distinct("card_num").alias("cards"),
            count("*").alias("events"),
            F.max("event_dt").alias("last_event_dt"),
        )
        .withColumn("city_rank", row_number().over(rank_window))
        .where(col("city_rank") <= top_n)
        .select(
            "terminal_city", "terminal", "city_rank", "cards", "events", "last_event_dt"
        )
    )


def _count_events_by_source(**sources: DataFrame) -> DataFrame:
    """Count the occurrences of each event key, with one count column per named source."""
    tagged = [
        df.select(*EVENT_KEY, lit(name).alias("side")) for name, df in sources.items()
    ]
    counts = [count_if(col("side") == name).alias(name) for name in sources]
    return union_by_name(tagged).groupBy(*EVENT_KEY).agg(*counts)


def diff_event_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the events whose counts differ between two snapshots of the mart."""
    counts = _count_events_by_source(events_before=before, events_after=after)
    return counts.where("events_before != events_after")


def compare_version_modes(
    all_version_events: DataFrame, as_of_events: DataFrame
) -> DataFrame:
    """Compare event counts between the two version modes, per day and rule.

    ``only_all`` counts events caused by outdated versions, and ``only_as_of`` those they mask.
    """
    return (
        _count_events_by_source(in_all=all_version_events, in_as_of=as_of_events)
        .groupBy(day_of("event_dt").alias("event_day"), "event_type")
        .agg(
            F.sum("in_all").alias("events_all"),
            F.sum("in_as_of").alias("events_as_of"),
            count_if(col("in_as_of") == 0).alias("only_all"),
            count_if(col("in_all") == 0).alias("only_as_of"),
        )
    )
