"""Approximate aggregations that use bounded-size sketches to avoid shuffling every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from cardvigil.fraud.guessing import filter_card_operations
from cardvigil.functions.times import day_of
from cardvigil.model import AMOUNT, DAY, LONG, TEXT, build_schema

CARD_SKETCH_SCHEMA = build_schema(
    trans_day=DAY, oper_type=TEXT, operations=LONG, cards=BinaryType()
)

# 2^15 registers take at most 32 KiB, and give a standard error of 0.6%.
SKETCH_LOG_REGISTERS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# This many counters keep the count error below 0.1% of the total row count.
MAX_TRACKED_KEYS = 3_000


def build_daily_card_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of cards per day and operation type. Later loads can append more."""
    card_sketch = hll_sketch_agg(xxhash64("card_num"), SKETCH_LOG_REGISTERS)
    return (
        filter_card_operations(transactions)
        .groupBy(day_of("trans_date").alias("trans_day"), "oper_type")
        .agg(count("*").alias("operations"), card_sketch.alias("cards"))
    )


def estimate_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct cards using only stored sketches."""

    def estimate_cardinality(sketch: Column) -> Column:
        # The self-union forces a register-based estimate, which is independent of row order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    def estimate_since(day_offset: int) -> Column:
        window = Window.partitionBy("oper_type").orderBy(unix_date("trans_day"))
        return estimate_cardinality(
            hll_union_agg("cards").over(window.rangeBetween(day_offset, 0))
        )

    return (
        sketches.groupBy("trans_day", "oper_type")
        .agg(
            F.sum("operations").alias("operations"),
            hll_union_agg("cards").alias("cards"),
        )
        .select(
            *["trans_day", "oper_type", "operations"],
            estimate_cardinality(col("cards")).alias("cards_day"),
            estimate_since(-6).alias("cards_7d"),
            estimate_since(Window.unboundedPreceding).alias("cards_to_date"),
        )
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute the min, max and approximate p50, p90 and p99 amounts per operation type and result."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    cents = (col("amt") * 100).cast("long")
    quantile_cents = percentile_approx(
        cents, list(probabilities.values()), QUANTILE_ACCURACY
    )
    quantiles = [
        (quantile_cents[index].cast("decimal(12,0)") / 100).cast(AMOUNT).alias(name)
        for index, name in enumerate(probabilities)
    ]
    return (
        transactions.where(isnotnull("amt"))
        .groupBy("oper_type", "oper_result")
        .agg(
            count("*").alias("operations"),
            F.min("amt").alias("min_amt"),
            *quantiles,
            F.max("amt").alias("max_amt"),
        )
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find cards and terminals that account for at least ``min_share`` of a day's operations.

    The threshold is 10% below ``min_share``. This exceeds the sketch error, preventing false negatives.
    """
    threshold = 0.9 * min_share
    max_tracked = max(MAX_TRACKED_KEYS, int(MAX_TRACKED_KEYS * 0.01 / min_share))
    top_k = expr(f"approx_top_k(key_value, {int(1 / threshold) + 10}, {max_tracked})")
    keys = [col("card_num").alias("card"), col("terminal")]
    return (
        transactions.unpivot(
            day_of("trans_date").alias("trans_day"), keys, "key_type", "key_value"
        )
        .dropna()
        .groupBy("trans_day", "key_type")
        .agg(count("*").alias("day_rows"), top_k.alias("top"))
        .select(
            "trans_day",
            "key_type",
            "day_rows",
            inline("top").alias("key_value", "est_rows"),
        )
        .where(col("est_rows") >= col("day_rows") * threshold)
        .select("trans_day", "key_type", "key_value", "day_rows", "est_rows")
    )
