"""Test that the daily report scans adopted facts only to find its date and read that day's rows."""

from __future__ import annotations

from decimal import Decimal

from cardvigil.fraud.rules import DIFFERENT_CITIES, EXPIRED_CONTRACT
from cardvigil.model import OPEN_END_TIME
from cardvigil.queries import jobs
from tests.support import assert_same_rows, at, counting_reads, write_export

ALWAYS_VALID = (at("1"), OPEN_END_TIME, "N")


def test_report_scans_adopted_transactions_twice(spark, tmp_path):
    events = [
        ("2 10:00", "x"),
        ("3 10:00", "x"),
        ("3 10:00", "x"),
        ("3 10:05", "y"),
        ("3", None),
    ]
    transactions = [
        ("1", at(time), "a", None, Decimal(1), "SUCCESS", key) for time, key in events
    ]
    transactions += [(None, at("3"), *[None] * 5), (None,) * 7]
    export_dir = write_export(
        tmp_path,
        fact_transactions=transactions,
        card_history=[("a", "a", *ALWAYS_VALID)],
        account_history=[("a", at("1"), "a", *ALWAYS_VALID)],
        client_history=[("a", *[None] * 7, *ALWAYS_VALID)],
        terminal_history=[(key, None, key, None, *ALWAYS_VALID) for key in "xy"],
    )
    with counting_reads(spark, export_dir) as rows_read:
        mart_df = jobs.daily_fraud_report(spark, export_dir).select(
            "event_type", "event_dt"
        )
    assert_same_rows(
        mart_df, [(EXPIRED_CONTRACT, at("3 10:00")), (DIFFERENT_CITIES, at("3 10:00"))]
    )
    assert rows_read.value == 2 * len(transactions)


def test_report_is_empty_without_transactions(spark, tmp_path):
    assert jobs.daily_fraud_report(spark, write_export(tmp_path)).isEmpty()
