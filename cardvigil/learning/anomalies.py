"""Anomaly scoring of transactions against each card's usual amount, time of day and city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    hour,
    isnotnull,
    lit,
    log,
    when,
    zeroifnull,
)

from cardvigil.fraud.context import join_timeline_as_of
from cardvigil.learning.training import log_amount
from cardvigil.operators.periods import ValidityPeriods
from cardvigil.operators.skew import HotGroups, find_hot_groups, lookup_join
from cardvigil.storage.scratch import pin

HOURS_PER_BAND = 3
# Weight of the global prior, as a pseudo-count added to each card's own operations.
PRIOR_OPERATIONS = 5
# Maps each categorical feature to its output score column.
HABIT_SCORE_COLUMNS = {"hour_band": "hour_score", "terminal_city": "city_score"}


def compute_anomaly_scores(
    history_df: DataFrame, current_df: DataFrame, cities: ValidityPeriods
) -> DataFrame:
    """Score ``current_df`` with three surprisal values, in nats, and their sum ``anomaly_score``.

    A card's log amounts are modelled as normal, and its hours and cities as categorical. All are
    estimated from ``history_df`` and shrunk towards the global distribution, so an unseen card is
    scored as an average one. Missing values score zero.
    """

    def add_features(transactions: DataFrame) -> DataFrame:
        hour_band = floor(hour("trans_date") / HOURS_PER_BAND).cast("string")
        return join_timeline_as_of(transactions, cities).withColumns(
            {"hour_band": hour_band, "size": log_amount()}
        )

    log_amt = col("size")
    profile_df = (
        add_features(history_df.where(isnotnull("card_num")))
        .groupBy("card_num", *HABIT_SCORE_COLUMNS)
        .agg(
            count("*").alias("uses"),
            count(log_amt).alias("sized"),
            F.sum(log_amt).alias("size_sum"),
            F.sum(log_amt * log_amt).alias("square_sum"),
        )
    )
    profile_df = pin(profile_df, "card-habits")
    hot_groups = find_hot_groups(current_df, ["card_num"])
    scored_df = _with_amount_score(add_features(current_df), profile_df, hot_groups)
    for feature in HABIT_SCORE_COLUMNS:
        scored_df = _with_habit_score(scored_df, profile_df, feature, hot_groups)
    score_columns = ["amount_score", *HABIT_SCORE_COLUMNS.values()]
    return scored_df.select(
        *[
            "trans_id",
            "trans_date",
            "card_num",
            "amt",
            "terminal",
            "terminal_city",
            *score_columns,
        ],
        sum(map(col, score_columns)).alias("anomaly_score"),
    )


def _with_amount_score(
    df: DataFrame, profile_df: DataFrame, hot_groups: HotGroups | None
) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("sized", "size_sum", "square_sum")]
    totals = profile_df.agg(*sums).first()
    prior_mean = totals.size_sum / totals.sized if totals.sized else 0.0
    prior_mean_square = totals.square_sum / totals.sized if totals.sized else 1.0

    weight = zeroifnull("sized") + PRIOR_OPERATIONS
    mean = (zeroifnull("size_sum") + PRIOR_OPERATIONS * prior_mean) / weight
    variance = (
        zeroifnull("square_sum") + PRIOR_OPERATIONS * prior_mean_square
    ) / weight - mean * mean
    score = (col("size") - mean) ** 2 / (2 * greatest(variance, lit(0.01)))
    joined_df = lookup_join(
        df, profile_df.groupBy("card_num").agg(*sums), ["card_num"], hot=hot_groups
    )
    return joined_df.select(*df.columns, zeroifnull(score).alias("amount_score"))


def _with_habit_score(
    df: DataFrame, profile_df: DataFrame, feature: str, hot_groups: HotGroups | None
) -> DataFrame:
    def count_operations(alias: str, *keys: str) -> DataFrame:
        return (
            profile_df.where(isnotnull(feature))
            .groupBy(*keys)
            .agg(F.sum("uses").alias(alias))
        )

    global_counts_df = pin(count_operations("common_uses", feature), "common-habits")
    total_count = global_counts_df.agg(F.sum("common_uses")).first()[0] or 0
    joined_df = lookup_join(df, global_counts_df, [feature])
    joined_df = lookup_join(
        joined_df,
        count_operations("card_uses", "card_num"),
        ["card_num"],
        hot=hot_groups,
    )
    joined_df = lookup_join(
        joined_df,
        count_operations("own_uses", "card_num", feature),
        ["card_num", feature],
        hot=hot_groups,
    )

    prior_count = PRIOR_OPERATIONS * (zeroifnull("common_uses") + 1) / (total_count + 1)
    probability = (zeroifnull("own_uses") + prior_count) / (
        zeroifnull("card_uses") + PRIOR_OPERATIONS
    )
    surprisal = when(isnotnull(feature), F.abs(log(probability))).otherwise(0.0)
    return joined_df.select(*df.columns, surprisal.alias(HABIT_SCORE_COLUMNS[feature]))
