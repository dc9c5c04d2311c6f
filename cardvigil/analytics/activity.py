"""Transaction activity metrics for cards, terminals and cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    when,
)

from cardvigil.fraud.context import join_timeline_as_of
from cardvigil.fraud.guessing import filter_card_operations
from cardvigil.functions.measures import rejected, sum_successful_amounts, total
from cardvigil.functions.times import HOUR, MINUTE, day_of, floor_time, plus_seconds
from cardvigil.model import LONG, TEXT, TIME, TOTAL, build_schema
from cardvigil.operators.periods import ValidityPeriods, merge_periods
from cardvigil.operators.sizing import aggregate_high_cardinality, repartition_by_size

BURST_GAP_SECONDS = 20 * MINUTE
BURST_SCHEMA = build_schema(
    card_num=TEXT,
    first_dt=TIME,
    last_dt=TIME,
    operations=LONG,
    rejects=LONG,
    success_amt=TOTAL,
)

WINDOW_LENGTH = HOUR
WINDOW_STEP = 20 * MINUTE


def _count_aggregates() -> list[Column]:
    return [count("*").alias("operations"), count_if(rejected()).alias("rejects")]


def aggregate_city_turnover(
    transactions: DataFrame, cities: ValidityPeriods
) -> DataFrame:
    """Aggregate daily totals by operation type and the terminal's city at transaction time."""
    with_city = join_timeline_as_of(transactions.where(isnotnull("trans_date")), cities)
    day = day_of("trans_date").alias("trans_day")
    return with_city.groupBy(day, "terminal_city", "oper_type").agg(
        *_count_aggregates(),
        count_distinct("card_num").alias("cards"),
        sum_successful_amounts().alias("success_amt"),
    )


def aggregate_terminal_slots(transactions: DataFrame) -> DataFrame:
    """Aggregate by terminal and ``WINDOW_STEP`` time slot. Totals are additive across batches."""
    valid_df = transactions.where(isnotnull("terminal") & isnotnull("trans_date"))
    slotted_df = valid_df.withColumn(
        "slot_start", floor_time("trans_date", WINDOW_STEP)
    )
    measures = [
        *_count_aggregates(),
        total(when(rejected(), col("amt"))).alias("rejected_amt"),
    ]
    return aggregate_high_cardinality(
        slotted_df, transactions.count(), ["terminal", "slot_start"], *measures
    )


def find_high_reject_windows(
    slots: DataFrame, min_rejects: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Find sliding one-hour windows where a terminal meets both the reject count and rate thresholds.

    Slots are shuffled before being exploded into windows. Even a hot terminal has only one row
    per slot and batch, so no skew handling is needed.
    """
    offsets = list(range(0, WINDOW_LENGTH, WINDOW_STEP))
    return (
        repartition_by_size(slots, slots.count() * len(offsets), "terminal")
        .withColumn("offset", explode(lit(offsets)))
        .groupBy(
            "terminal", plus_seconds("slot_start", -col("offset")).alias("window_start")
        )
        .agg(
            F.sum("operations").alias("operations"),
            F.sum("rejects").alias("rejects"),
            total("rejected_amt").alias("rejected_amt"),
        )
        .where(
            col("rejects") >= greatest(lit(min_rejects), col("operations") * min_share)
        )
    )


def build_partial_bursts(transactions: DataFrame, estimated_rows: int = 0) -> DataFrame:
    """Pre-aggregate each card's transactions into time slots of ``BURST_GAP_SECONDS``.

    Rows in one slot always share a burst. ``estimated_rows`` is the approximate input size, if known.
    """
    slotted_df = filter_card_operations(transactions).withColumn(
        "slot", floor_time("trans_date", BURST_GAP_SECONDS)
    )
    measures = [
        F.min("trans_date").alias("first_dt"),
        F.max("trans_date").alias("last_dt"),
        *_count_aggregates(),
        sum_successful_amounts().alias("success_amt"),
    ]
    return aggregate_high_cardinality(
        slotted_df, estimated_rows, ["card_num", "slot"], *measures
    ).select(*BURST_SCHEMA.names)


def merge_bursts(bursts: DataFrame, estimated_rows: int = 0) -> DataFrame:
    """Merge each card's partial or complete bursts that are less than ``BURST_GAP_SECONDS`` apart.

    ``estimated_rows`` is the approximate input size, if known. Even a hot card has at most one
    partial burst per slot, so no skew handling is needed.
    """
    measures = [
        F.sum("operations").alias("operations"),
        F.sum("rejects").alias("rejects"),
        total("success_amt").alias("success_amt"),
    ]
    max_gap = BURST_GAP_SECONDS - 1
    return merge_periods(
        bursts,
        ["card_num"],
        "first_dt",
        "last_dt",
        max_gap=max_gap,
        size=estimated_rows,
        measures=measures,
    )
