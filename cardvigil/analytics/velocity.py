"""Per-transaction card velocity features for fraud rules and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, when, zeroifnull

from cardvigil.fraud.guessing import filter_card_operations
from cardvigil.functions.measures import to_indicator, rejected, succeeded
from cardvigil.functions.times import DAY_SECONDS, HOUR, MINUTE, seconds_since_year_one
from cardvigil.model import TOTAL
from cardvigil.operators.skew import find_hot_groups, lookup_join
from cardvigil.storage.scratch import pin

# Feature name -> (measure to sum, lookback in seconds).
LOOKBACK_WINDOWS = {
    "ops_20m": ("operations", 20 * MINUTE),
    "rejects_20m": ("rejects", 20 * MINUTE),
    "ops_1h": ("operations", HOUR),
    "success_amt_24h": ("success_amt", DAY_SECONDS),
}
MEASURES = sorted({measure for measure, _ in LOOKBACK_WINDOWS.values()})
MAX_LOOKBACK_SECONDS = max(seconds for _, seconds in LOOKBACK_WINDOWS.values())


def compute_velocity_features(transactions: DataFrame) -> DataFrame:
    """Compute ``idle_s`` and rolling card activity per transaction, up to and including its second."""
    operations = filter_card_operations(transactions).withColumns(
        {
            "second": seconds_since_year_one("trans_date"),
            "operations": lit(1),
            "rejects": to_indicator(rejected()),
            "success_amt": when(succeeded(), col("amt")),
        }
    )
    columns = ["trans_id", "card_num", "trans_date", "amt", *LOOKBACK_WINDOWS, "idle_s"]
    hot_groups = find_hot_groups(operations, ["card_num"])
    non_hot_df = operations.where(~hot_groups.member) if hot_groups else operations
    features = _add_lookback_features(non_hot_df, "card_num").select(*columns)
    if hot_groups:
        features = features.unionByName(
            _compute_hot_card_features(operations.where(hot_groups.member)).select(
                *columns
            )
        )
    return features.withColumn("success_amt_24h", col("success_amt_24h").cast(TOTAL))


def _add_lookback_features(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Add ``idle_s`` and the lookback features, computing each as a difference of two running sums.

    Spark updates running sums incrementally, but recomputes a sliding frame for every row.
    """
    window = Window.partitionBy(*partition_keys).orderBy("second")

    def frame_up_to(seconds_ago: int) -> WindowSpec:
        return window.rangeBetween(Window.unboundedPreceding, -seconds_ago)

    features = {
        name: zeroifnull(F.sum(measure).over(frame_up_to(0)))
        - zeroifnull(F.sum(measure).over(frame_up_to(seconds)))
        for name, (measure, seconds) in LOOKBACK_WINDOWS.items()
    }
    features["idle_s"] = col("second") - F.max("second").over(frame_up_to(1))
    return df.withColumns(features)


def _compute_hot_card_features(operations: DataFrame) -> DataFrame:
    """Compute features for hot cards by pre-aggregating per second and partitioning by time block.

    Each block spans the longest lookback, so only the previous block has to be replicated into it.
    """
    second_keys = ["card_num", "second"]
    block_keys = ["card_num", "block"]
    totals = operations.groupBy(*second_keys).agg(
        *[F.sum(name).alias(name) for name in MEASURES]
    )
    totals = pin(
        totals.withColumn("block", expr(f"second DIV {MAX_LOOKBACK_SECONDS}")),
        "card-seconds",
    )
    replicated = totals.withColumn("serves", expr("explode(array(block, block + 1))"))

    previous_block_end = lag(F.max("second")).over(
        Window.partitionBy("card_num").orderBy("block")
    )
    previous_activity = totals.groupBy(*block_keys).agg(
        previous_block_end.alias("last_active")
    )
    features = (
        _add_lookback_features(replicated, "card_num", "serves")
        .where("serves = block")
        .join(previous_activity, block_keys)
        .selectExpr(
            *second_keys,
            *LOOKBACK_WINDOWS,
            "coalesce(idle_s, second - last_active) AS idle_s",
        )
    )
    return lookup_join(
        operations,
        features,
        second_keys,
        "inner",
        find_hot_groups(operations, second_keys),
    )
