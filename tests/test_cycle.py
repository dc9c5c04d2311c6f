"""Test that catch-up reports each day in full and scans adopted facts only for days they cover."""

from __future__ import annotations

from decimal import Decimal

from cardvigil.fraud.rules import DIFFERENT_CITIES
from cardvigil.model import OPEN_END_TIME
from cardvigil.plans.cycle import catch_up
from cardvigil.queries.workspace import warehouse_copy
from cardvigil.sources.export import Export
from tests.support import (
    assert_same_rows,
    at,
    counting_reads,
    make_file_lines,
    write_export,
)

ALWAYS_VALID = (at("1"), OPEN_END_TIME, "N")


def test_reports_for_later_days_do_not_scan_adopted_facts(spark, tmp_path):
    # All transactions and file lines are synthetic, including the malformed line.
    def make_line(trans_id: str, time: str, terminal: str, card: str = "a") -> str:
        return f"{trans_id};{at(time) if time else ''};1;{card};;SUCCESS;{terminal}"

    adopted_facts = [
        ("1", at("2 10:00"), "a", None, Decimal(1), "SUCCESS", "x")
    ] * 2 + [(None,) * 7]
    lines_by_date = {
        "02032024": [make_line("2", "2 10:10", "y")],
        "03032024": [
            *[make_line("3", "3 10:00", "x")] * 2,
            make_line("", "3 10:10", "y"),
            "broken",
        ],
        "04032024": [
            make_line("4", "3 10:20", "x"),
            make_line("5", "", "y"),
            make_line("6", "3 10:30", "y", ""),
        ],
    }
    export_dir = write_export(
        tmp_path,
        fact_transactions=adopted_facts,
        transaction_lines=[
            row
            for file_date, lines in lines_by_date.items()
            for row in make_file_lines(f"transactions_{file_date}.txt", *lines)
        ],
        card_history=[("a", "a", *ALWAYS_VALID)],
        account_history=[("a", None, "a", *ALWAYS_VALID)],
        client_history=[("a", *[None] * 7, *ALWAYS_VALID)],
        terminal_history=[
            (key, None, city, None, *ALWAYS_VALID) for key, city in zip("xy", "AB")
        ],
    )
    export = Export(spark, export_dir)
    warehouse = warehouse_copy(export)
    with counting_reads(spark, export_dir) as rows_read:
        catch_up(warehouse, export.inbox(), [])

    report_times = {"2 10:00": "3 10:05", "3 10:00": "4 10:05", "3 10:10": "5 10:05"}
    assert_same_rows(
        warehouse.mart.read().select("event_type", "event_dt", "report_dt"),
        [
            (DIFFERENT_CITIES, at(event), at(report))
            for event, report in report_times.items()
        ],
    )
    # One scan to find the last adopted day, two for that day's report, and one per load for IDs.
    assert rows_read.value == 6 * len(adopted_facts)
