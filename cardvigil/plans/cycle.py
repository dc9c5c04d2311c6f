"""Backfill pending dates in order, producing the same mart as uninterrupted daily runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from cardvigil.fraud.enrichment import VersionMode
from cardvigil.fraud.rules import Thresholds
from cardvigil.plans.load import plan_loads_by_date
from cardvigil.plans.report import REPORT_RUN_WATERMARK, run_daily_report
from cardvigil.sources.bank import BankSource
from cardvigil.sources.inbox import Inbox
from cardvigil.storage.scratch import temporary_pins
from cardvigil.storage.warehouse import Warehouse

REPORT_DELAY = timedelta(minutes=5)


def catch_up(
    warehouse: Warehouse,
    inbox: Inbox,
    sources: Sequence[BankSource],
    version_mode: VersionMode = VersionMode.ALL,
    thresholds: Thresholds = Thresholds(),
) -> None:
    """Run the load and then the report for each pending file date, oldest first, until none remain.

    A report covers only the latest stored day. If a previous run stopped between a load and its
    report, that report must run before anything else is loaded.
    """
    last_load_time = warehouse.ledger.last_run_time()
    if (
        last_load_time
        and warehouse.report_marks.get(REPORT_RUN_WATERMARK) < last_load_time
    ):
        run_daily_report(
            warehouse, last_load_time + REPORT_DELAY, version_mode, thresholds
        )

    with temporary_pins(warehouse.spark):
        while loads := plan_loads_by_date(warehouse, inbox, sources=sources):
            # Loads never append to the base export, so this upper bound holds for every report.
            cutoff = warehouse.latest_day() or date.min
            for load in loads:
                load.run()
                due_at = load.run_time + REPORT_DELAY
                run_daily_report(
                    warehouse, due_at, version_mode, thresholds, adopted_until=cutoff
                )
