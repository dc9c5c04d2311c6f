"""Command-line interface. Failed jobs raise so that schedulers see a non-zero exit status."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from cardvigil.fraud.enrichment import VersionMode
from cardvigil.fraud.rules import Thresholds
from cardvigil.model import BANK_DIMENSIONS, DIMENSIONS, REPAIRS_SCHEMA
from cardvigil.plans import repairs, report
from cardvigil.plans.cycle import catch_up
from cardvigil.plans.load import run_daily_load
from cardvigil.plans.maintenance import repair_stored_history
from cardvigil.plans.setup import set_up_warehouse
from cardvigil.session import start_session
from cardvigil.sources.bank import BankSource
from cardvigil.sources.database import Database, DatabaseSource
from cardvigil.sources.export import Export
from cardvigil.sources.inbox import FolderInbox, Inbox
from cardvigil.storage.scratch import temporary_pins
from cardvigil.storage.warehouse import Warehouse
from cardvigil.streaming.feeds import TransactionFeed


def _build_sources(spark: SparkSession, options: Namespace) -> Sequence[BankSource]:
    if not options.bank.startswith("jdbc:"):
        return Export(spark, options.bank).sources()
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    database = Database(spark, options.bank, properties)
    prefix = f"{options.bank_schema}." if options.bank_schema else ""
    return [DatabaseSource(d, database, prefix + d.name) for d in BANK_DIMENSIONS]


def _build_inbox(spark: SparkSession, options: Namespace) -> Inbox:
    if options.inbox:
        return FolderInbox(spark, options.inbox)
    return Export(spark, options.inbox_tables).inbox()


def _parse_rule_options(options: Namespace) -> tuple[VersionMode, Thresholds]:
    return VersionMode(options.versions), Thresholds(
        guess_rejects=options.guess_rejects
    )


def _setup(warehouse: Warehouse, options: Namespace) -> None:
    """Create the tables that are missing."""
    spark = warehouse.spark
    if options.start_from:
        Warehouse.copy_of(Export(spark, options.start_from), warehouse.root)
    set_up_warehouse(spark, warehouse.root, _build_sources(spark, options))


def _load(warehouse: Warehouse, options: Namespace) -> None:
    """Load each feed's oldest waiting files and the bank's changes."""
    spark = warehouse.spark
    run_daily_load(
        warehouse,
        _build_inbox(spark, options),
        _build_sources(spark, options),
        options.at,
    )


def _report(warehouse: Warehouse, options: Namespace) -> None:
    """Append the latest day's new fraud events to the mart."""
    report.run_daily_report(warehouse, options.at, *_parse_rule_options(options))


def _catch_up(warehouse: Warehouse, options: Namespace) -> None:
    """Load and report every waiting day in turn."""
    spark = warehouse.spark
    catch_up(
        warehouse,
        _build_inbox(spark, options),
        _build_sources(spark, options),
        *_parse_rule_options(options),
    )


def _rebuild_report(warehouse: Warehouse, options: Namespace) -> None:
    """Report all stored days, or some of them again, into the rebuilt mart or in place."""
    report_args = options.at, *_parse_rule_options(options)
    if options.days:
        report.correct_mart(
            warehouse, options.days, *report_args, in_place=options.in_place
        )
    else:
        report.rebuild_mart(warehouse, *report_args, in_place=options.in_place)


def _update_cases(warehouse: Warehouse, options: Namespace) -> None:
    """Write the case table, or correct it for what was loaded since."""
    if report.get_case_table(warehouse).exists() and not options.afresh:
        report.update_case_table(warehouse)
    else:
        report.write_case_table(warehouse)


def _reload_quarantined_lines(warehouse: Warehouse, options: Namespace) -> None:
    """Load the quarantined transaction lines that senders have repaired."""
    repaired_lines = warehouse.spark.read.schema(REPAIRS_SCHEMA).parquet(
        options.repairs
    )
    repairs.reload_repaired_lines(warehouse, repaired_lines, options.at)


def _load_late_workbooks(warehouse: Warehouse, options: Namespace) -> None:
    """Correct the terminal history for workbooks that came after their date was loaded."""
    repairs.load_late_parts(
        warehouse, _build_inbox(warehouse.spark, options), options.at
    )


def _repair_history(warehouse: Warehouse, options: Namespace) -> None:
    """Rewrite a history as clean chains of versions."""
    repair_stored_history(warehouse, {d.name: d for d in DIMENSIONS}[options.history])


def _watch(warehouse: Warehouse, options: Namespace) -> None:
    """Load transaction files as they arrive."""
    feed = TransactionFeed(warehouse, FolderInbox(warehouse.spark, options.inbox))
    feed.start(feed.arrivals(), options.every).awaitTermination()


def _build_parser() -> ArgumentParser:
    bank, inbox, run_time, rules = (ArgumentParser(add_help=False) for _ in range(4))
    bank.add_argument(
        "--bank", required=True, help="a JDBC URL, or a folder of Parquet tables"
    )
    bank.add_argument(
        "--bank-schema", help="the database schema of cards, accounts and clients"
    )
    bank.add_argument(
        "--jdbc-properties", type=Path, help="a JSON file of connection properties"
    )
    inbox_group = inbox.add_mutually_exclusive_group(required=True)
    inbox_group.add_argument(
        "--inbox", help="the folder into which CSV and XLSX files are delivered"
    )
    inbox_group.add_argument(
        "--inbox-tables", help="a folder with those files landed as Parquet"
    )
    run_time.add_argument(
        "--at", type=datetime.fromisoformat, default=datetime.now(), help="run time"
    )
    rules.add_argument(
        "--versions", choices=[v.value for v in VersionMode], default="all"
    )
    rules.add_argument("--guess-rejects", type=int, choices=[1, 2, 3], default=2)

    parser = ArgumentParser(
        prog="cardvigil", description="Warehouse loads and fraud reports."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, job, *parents: ArgumentParser) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=job.__doc__, parents=parents)
        subparser.add_argument("warehouse", help="the warehouse's folder")
        subparser.set_defaults(job=job)
        return subparser

    setup = add_command("setup", _setup, bank)
    setup.add_argument(
        "--start-from", help="an export whose facts, histories and marks to adopt"
    )
    add_command("load", _load, bank, inbox, run_time)
    add_command("report", _report, run_time, rules)
    add_command("catch-up", _catch_up, bank, inbox, rules)
    rebuild = add_command("rebuild", _rebuild_report, run_time, rules)
    rebuild.add_argument("--days", nargs="+", type=date.fromisoformat)
    rebuild.add_argument(
        "--in-place", action="store_true", help="correct the daily reports' mart"
    )
    add_command("cases", _update_cases).add_argument(
        "--afresh", action="store_true", help="judge all days"
    )
    reload_lines = add_command("reload-lines", _reload_quarantined_lines, run_time)
    reload_lines.add_argument(
        "--repairs", required=True, help="a Parquet table of repaired lines"
    )
    add_command("late-parts", _load_late_workbooks, inbox, run_time)
    add_command("repair", _repair_history).add_argument(
        "history", choices=[d.name for d in DIMENSIONS]
    )
    watch = add_command("watch", _watch)
    watch.add_argument("--inbox", required=True, help="the folder to watch")
    watch.add_argument(
        "--every", help="an interval such as '1 minute'; without it, run once"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardvigil").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session()
    with temporary_pins(spark):
        options.job(Warehouse(spark, options.warehouse), options)
