"""Tests that task count, not task size, scales with input volume, without changing results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, spark_partition_id

from cardvigil.analytics import activity
from cardvigil.fraud.enrichment import Enrichment, VersionMode
from cardvigil.model import OPEN_END_TIME, TRANSACTIONS
from cardvigil.operators.sizing import MAX_TASK_ROWS_SETTING, aggregate_high_cardinality
from cardvigil.operators.skew import MAX_GROUP_ROWS_SETTING
from cardvigil.queries import fraud, fraud_sql
from cardvigil.sources.export import Export
from cardvigil.streaming.monitors import BurstMonitor
from tests.support import (
    NO_BROADCASTS,
    assert_matches_sql,
    assert_same_rows,
    at,
    get_physical_plan,
    settings,
    write_export,
)

ROWS_PER_TASK = 200
KEYS = [str(number) for number in range(500)]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(
        spark,
        {MAX_TASK_ROWS_SETTING: str(ROWS_PER_TASK), MAX_GROUP_ROWS_SETTING: "100"},
    ):
        yield


@pytest.fixture
def bank(spark, tmp_path) -> Export:
    """Build an export with 500 cards each rejected in two cities and one hot card used every minute."""
    always_valid = (at("1"), OPEN_END_TIME, "N")
    cards = [*KEYS, "busy"]
    rejected_rows = [
        (key, at(f"2 10:0{n}"), key, None, Decimal(1), "REJECT", KEYS[int(key) - n])
        for key in KEYS
        for n in range(2)
    ]
    hot_card_rows = [
        (
            None,
            at(f"3 {n // 60:02}:{n % 60:02}"),
            "busy",
            None,
            Decimal(1),
            "SUCCESS",
            key,
        )
        for n, key in enumerate(KEYS * 2)
    ]
    folder = write_export(
        tmp_path,
        fact_transactions=rejected_rows + hot_card_rows,
        card_history=[(key, key, *always_valid) for key in cards],
        account_history=[
            (key, at("1") if key == "7" else None, key, *always_valid) for key in cards
        ],
        client_history=[(key, *[None] * 7, *always_valid) for key in cards],
        terminal_history=[
            (key, "POS", "AB"[int(key) % 2], None, *always_valid) for key in KEYS
        ],
    )
    return Export(spark, folder)


def assert_small_tasks(df: DataFrame, expected_rows: int) -> None:
    partition_ids = df.select(spark_partition_id().alias("task"), "*").toArrow()["task"]
    assert len(partition_ids) == expected_rows
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist())
        <= 2 * ROWS_PER_TASK
    )


def test_regular_and_hot_cards_are_enriched_in_small_tasks(bank):
    enrichment = Enrichment(bank.read(TRANSACTIONS), bank, VersionMode.AS_OF)
    assert_small_tasks(enrichment.card_days("card_num", "next_city"), 2_000)


def test_multi_city_operations_are_detected_in_small_tasks(spark, bank):
    assert_small_tasks(fraud.multi_city_operations(spark, bank.folder), 2_000)


def test_bursts_are_merged_in_small_tasks(spark, bank, tmp_path):
    monitor = BurstMonitor(spark, f"{tmp_path}/job")
    original_revise = monitor.bursts.revise

    def revise_with_size_check(batch: int, old: DataFrame, new: DataFrame) -> None:
        assert_small_tasks(new, 501)
        original_revise(batch, old, new)

    monitor.bursts.revise = revise_with_size_check
    monitor.absorb(bank.read(TRANSACTIONS), 0)
    assert_same_rows(
        monitor.alerts.read(), [("busy", at("3"), at("3 16:39"), 1_000, 0, 1_000)]
    )


def test_high_cardinality_aggregation_returns_one_row_per_hot_or_null_key(spark):
    df = spark.range(2_000).selectExpr("nullif(least(id, 1000), 0) AS key")
    totals = aggregate_high_cardinality(df, 2_000, ["key"], count("*").alias("rows"))
    assert_small_tasks(totals, 1_001)
    assert_same_rows(
        totals, [(None, 1), *[(key, 1) for key in range(1, 1_000)], (1_000, 1_000)]
    )


def test_addresses_and_clients_not_at_risk_are_pruned_before_shuffle(spark, bank):
    with settings(spark, NO_BROADCASTS):
        first_rows = Enrichment(bank.read(TRANSACTIONS), bank).first_rows_at_risk()
        plan = get_physical_plan(first_rows)
        assert_same_rows(first_rows.select("client_id", "terminal_city"), [("7", "B")])
    assert "_bloom_filter" in plan and "terminal_address" not in plan


def test_hot_card_at_risk_is_ranked_in_small_tasks(bank):
    enrichment = Enrichment(bank.read(TRANSACTIONS), bank)
    assert_small_tasks(
        enrichment._join_few(enrichment._holders).select("card_num"), 2_000
    )


def test_prefiltering_and_small_tasks_preserve_all_events(
    spark, dirty_export, dirty_database
):
    effect = fraud.report_version_effect(spark, dirty_export)
    assert assert_matches_sql(effect, dirty_database, fraud_sql.VERSION_EFFECT) > 0


def test_reject_windows_are_aggregated_in_small_tasks(bank):
    transactions = bank.read(TRANSACTIONS)
    slots = activity.aggregate_terminal_slots(transactions.union(transactions))
    assert_small_tasks(slots, 1_500)
    windows = activity.find_high_reject_windows(slots)
    assert_small_tasks(windows, 1_500)
    window_starts = [at(f"2 {time}") for time in ("09:20", "09:40", "10:00")]
    assert_same_rows(
        windows, [(key, start, 4, 4, 4) for key in KEYS for start in window_starts]
    )
