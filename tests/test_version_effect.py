"""Tests that the two compared reports share all computation that is independent of version mode."""

from __future__ import annotations

from decimal import Decimal

from cardvigil.model import OPEN_END_TIME
from cardvigil.operators.sizing import MAX_TASK_ROWS_SETTING
from cardvigil.operators.skew import MAX_GROUP_ROWS_SETTING
from cardvigil.queries import fraud, fraud_sql
from tests.support import (
    assert_matches_sql,
    at,
    counting_reads,
    open_database,
    settings,
    write_export,
)

ALWAYS_VALID = (at("1"), OPEN_END_TIME, "N")


def test_both_reports_share_key_counts_and_hot_card_rows(spark, tmp_path):
    cards = ["busy", None, *map(str, range(8))]
    card_terminal_pairs = zip(
        (cards + ["busy"] * 2) * 40, ["x", "y", "y", "x", None] * 96
    )
    transactions = [
        (
            str(n % 7),
            at(f"2 {n // 60:02}:{n % 60:02}"),
            card,
            None,
            Decimal(1),
            "SUCCESS",
            terminal,
        )
        for n, (card, terminal) in enumerate(card_terminal_pairs)
    ]
    transactions += [*transactions[:120], (None,) * 7]
    folder = write_export(
        tmp_path,
        fact_transactions=transactions,
        card_history=[(key, key, *ALWAYS_VALID) for key in cards],
        account_history=[(key, at("1"), key, *ALWAYS_VALID) for key in cards],
        client_history=[(key, *[None] * 7, *ALWAYS_VALID) for key in cards],
        terminal_history=[
            ("x", None, "A", None, *ALWAYS_VALID),
            ("y", None, "B", None, at("1"), at("2 03:59:59"), "N"),
            ("y", None, "A", None, at("2 04:00"), OPEN_END_TIME, "N"),
        ],
    )
    limits = {MAX_TASK_ROWS_SETTING: "200", MAX_GROUP_ROWS_SETTING: "100"}
    with settings(spark, limits), counting_reads(spark, folder) as rows_read:
        effect = fraud.report_version_effect(spark, folder)
        assert (
            assert_matches_sql(effect, open_database(folder), fraud_sql.VERSION_EFFECT)
            == 2
        )
    assert 0 < rows_read.value <= 6 * len(transactions)


def test_version_effect_is_empty_without_transactions(spark, tmp_path):
    assert fraud.report_version_effect(spark, write_export(tmp_path)).isEmpty()
