"""Fraud mart jobs: the incremental daily report, full rebuilds and corrections."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardvigil.fraud.enrichment import VersionMode
from cardvigil.fraud.events import (
    CASE_SCHEMA,
    build_cases,
    detect_events,
    build_report_rows,
)
from cardvigil.fraud.revision import Revision
from cardvigil.fraud.rules import Thresholds
from cardvigil.fraud.summaries import diff_event_counts
from cardvigil.functions.times import moment, build_day_filter
from cardvigil.model import TRANSACTIONS
from cardvigil.operators.frames import collect_distinct_days, union_by_name
from cardvigil.session import run_concurrently
from cardvigil.sources.export import get_latest_transactions
from cardvigil.storage import files
from cardvigil.storage.control import REPORT_WATERMARK_KEY
from cardvigil.storage.scratch import pin, temporary_pins
from cardvigil.storage.tables import OverwriteTable
from cardvigil.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Control table key for the time of the last completed report.
REPORT_RUN_WATERMARK = "rep_fraud_run"
# File recording the warehouse state from which the case table was computed.
CASE_STATE_FILE = "_fraud_cases_state"


def run_daily_report(
    warehouse: Warehouse,
    report_time: datetime,
    version_mode: VersionMode = VersionMode.ALL,
    thresholds: Thresholds = Thresholds(),
    *,
    adopted_until: date = date.max,
) -> None:
    """Idempotently append the latest day's new events to the mart, then advance its watermark.

    ``adopted_until`` is a known upper bound on the transaction dates in the base export.
    """
    append_new_events(
        warehouse, report_time, version_mode, thresholds, adopted_until=adopted_until
    )
    advance_report_watermark(warehouse, report_time)


def append_new_events(
    warehouse: Warehouse,
    report_time: datetime,
    version_mode: VersionMode = VersionMode.ALL,
    thresholds: Thresholds = Thresholds(),
    *,
    adopted_until: date = date.max,
) -> None:
    """Append the latest day's events that are newer than the watermark.

    The rules run on the full day before filtering, because new events depend on earlier rows.
    """
    steps = [
        lambda: detect_events(
            _read_report_day(warehouse, adopted_until),
            warehouse,
            version_mode,
            thresholds,
        ),
        lambda: get_report_watermark(warehouse),
    ]
    with temporary_pins(warehouse.spark):
        events, watermark = run_concurrently(warehouse.spark, steps)
        new_events = events.where(col("event_dt") > moment(watermark))
        warehouse.mart.append(build_report_rows(new_events, report_time))


def _read_report_day(warehouse: Warehouse, adopted_until: date) -> DataFrame:
    """Return the latest day's transactions in a form that is cheap for the rules to reread.

    The base export isn't partitioned by day, so the day is materialized to avoid repeated full
    scans. A day after ``adopted_until`` has no rows there and is read from its own partitions only.
    """
    facts = warehouse.facts(TRANSACTIONS)
    last_loaded_day = max(facts.written_days(), default=date.min)
    if last_loaded_day > adopted_until:
        return (
            replace(facts, base=None)
            .read([last_loaded_day])
            .select(*TRANSACTIONS.columns)
        )
    transactions = get_latest_transactions(warehouse)
    if facts.base is None:
        return transactions
    return pin(transactions, "report-day")


def advance_report_watermark(warehouse: Warehouse, report_time: datetime) -> None:
    watermarks = {
        REPORT_WATERMARK_KEY: get_report_watermark(warehouse),
        REPORT_RUN_WATERMARK: report_time,
    }
    warehouse.report_marks.advance(watermarks)
    log.info(
        "Report of %s done; events are reported up to %s.",
        report_time,
        watermarks[REPORT_WATERMARK_KEY],
    )


def get_report_watermark(warehouse: Warehouse) -> datetime:
    """Return the watermark, or the mart's latest event time if a run failed before advancing it."""
    watermark = warehouse.report_marks.get(REPORT_WATERMARK_KEY)
    last_day = warehouse.mart.written_days()[-1:]
    if not last_day:
        return watermark
    return max(
        watermark, get_latest_event_time(warehouse.mart.read(last_day)).first()[0]
    )


def get_latest_event_time(mart: DataFrame) -> DataFrame:
    return mart.agg(F.max("event_dt").alias("latest_event_dt"))


def rebuild_mart(
    warehouse: Warehouse,
    report_time: datetime,
    version_mode: VersionMode = VersionMode.ALL,
    thresholds: Thresholds = Thresholds(),
    *,
    in_place: bool = False,
) -> None:
    """Recompute events for every stored day in one job, including days that were never reported.

    Overwrites the separate rebuilt mart, or the daily report mart if ``in_place`` is set.
    """
    with temporary_pins(warehouse.spark):
        events = detect_events(
            warehouse.read(TRANSACTIONS), warehouse, version_mode, thresholds
        )
        mart = warehouse.mart if in_place else warehouse.rebuilt_mart
        mart.replace(build_report_rows(events, report_time))


def find_days_with_late_rows(
    warehouse: Warehouse, first_load: int, reported: date | None
) -> list[date]:
    """Return the days up to ``reported`` that received transactions in ``first_load`` or later."""
    new_rows = warehouse.facts(TRANSACTIONS).read_from(first_load)
    return [
        day
        for day in collect_distinct_days(new_rows, "trans_date")
        if reported and day <= reported
    ]


def correct_mart(
    warehouse: Warehouse,
    days: Sequence[date],
    report_time: datetime,
    version_mode: VersionMode = VersionMode.ALL,
    thresholds: Thresholds = Thresholds(),
    *,
    in_place: bool = False,
) -> DataFrame:
    """Like ``rebuild_mart``, but overwrite only ``days`` and return their event count changes."""
    mart = warehouse.mart if in_place else warehouse.rebuilt_mart
    previous_events = pin(mart.read(days), "replaced-events")
    events = detect_events(
        warehouse.transactions_on(days), warehouse, version_mode, thresholds
    )
    rows = build_report_rows(events, report_time)
    if in_place:
        mart.replace(
            union_by_name(
                [mart.read().where(~build_day_filter("event_dt", days)), rows]
            )
        )
    else:
        mart.replace_days(rows, days)
    return diff_event_counts(previous_events, mart.read(days))


def get_case_table(warehouse: Warehouse) -> OverwriteTable:
    """Return the fraud case table used by investigators, partitioned by event date."""
    return OverwriteTable(
        warehouse.spark, warehouse.path("fraud_cases"), CASE_SCHEMA, "event_dt"
    )


def _write_case_state(warehouse: Warehouse, state: dict[str, int]) -> None:
    path = warehouse.path(CASE_STATE_FILE)
    files.write_text(warehouse.spark, path, json.dumps(state), overwrite=True)


def write_case_table(warehouse: Warehouse) -> DataFrame:
    """Rebuild the case table and return its contents."""
    table = get_case_table(warehouse)
    state = warehouse.state()
    with temporary_pins(warehouse.spark):
        table.replace(build_cases(warehouse.read(TRANSACTIONS), warehouse))
    _write_case_state(warehouse, state)
    return table.read()


def update_case_table(warehouse: Warehouse) -> DataFrame:
    """Incrementally update the case table with all loads since it was last written or updated.

    Returns the changed events, with ``action`` set to ``raised`` or ``withdrawn``.
    """
    if not (
        saved_state := files.read_text(warehouse.spark, warehouse.path(CASE_STATE_FILE))
    ):
        raise FileNotFoundError("There is no case table to revise; write it first.")
    table = get_case_table(warehouse)
    state = warehouse.state()
    revision = Revision.since(warehouse, json.loads(saved_state))
    stored = pin(table.read(revision.days), "old-cases")
    new = pin(revision.cases(), "new-cases")
    if revision.days:
        table.replace_days(
            union_by_name([revision.replaces(stored, "anti"), new]), revision.days
        )
    _write_case_state(warehouse, state)
    old = revision.replaces(stored)
    changes = {"raised": new.subtract(old), "withdrawn": old.subtract(new)}
    return union_by_name(
        df.select(lit(action).alias("action"), "*") for action, df in changes.items()
    )
