"""Warehouse corrections for late-arriving, repaired and backdated data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardvigil.audits.loads import get_changes_since
from cardvigil.model import BLACKLIST, REPAIRS_SCHEMA, TERMINALS, WORKBOOKS_SCHEMA
from cardvigil.operators.frames import union_by_name
from cardvigil.plans import repairs, report
from cardvigil.plans.load import (
    Load,
    load_fact_feed,
    load_snapshots,
    find_loadable_files,
)
from cardvigil.queries.workspace import (
    NEXT_LOAD_TIME,
    REPAIR_LOAD_TIME,
    warehouse_copy,
    with_text_end,
)
from cardvigil.sources.export import Export
from cardvigil.sources.inbox import (
    ARCHIVE_FOLDER,
    BLACKLIST_FEED,
    TRANSACTION_FEED,
    TableInbox,
)


def build_late_arrival_inbox(export: Export, *, replacing: bool) -> TableInbox:
    """Build an inbox that includes ``late_workbooks``, which override same-named files if ``replacing``."""
    inbox = export.inbox()
    late_files = export.table("late_workbooks", WORKBOOKS_SCHEMA)
    tables = [
        inbox.workbook_table(),
        late_files.where(~late_files.file_name.startswith(f"{ARCHIVE_FOLDER}/")),
    ]
    preferred, fallback = reversed(tables) if replacing else tables
    workbooks = union_by_name(
        [preferred, fallback.join(preferred, "file_name", "anti")]
    )
    return TableInbox(inbox.line_table, lambda: workbooks)


def reload_repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending transactions, then repaired lines, and return each quarantined line's outcome."""
    export = Export(spark, data_dir)
    warehouse = warehouse_copy(export)
    load_fact_feed(warehouse, export.inbox(), TRANSACTION_FEED, NEXT_LOAD_TIME)
    repaired_lines = export.table("repaired_lines", REPAIRS_SCHEMA)
    return repairs.reload_repaired_lines(warehouse, repaired_lines, REPAIR_LOAD_TIME)


def reload_repaired_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending workbooks, then late-arriving ones, and return the rows the late ones changed."""
    export = Export(spark, data_dir)
    warehouse = warehouse_copy(export)
    inbox = export.inbox()
    load_snapshots(warehouse, inbox)
    load_fact_feed(warehouse, inbox, BLACKLIST_FEED, NEXT_LOAD_TIME)

    state_before = warehouse.state()
    inbox = build_late_arrival_inbox(export, replacing=True)
    load_snapshots(warehouse, inbox, REPAIR_LOAD_TIME)
    load_fact_feed(
        warehouse,
        inbox,
        BLACKLIST_FEED,
        REPAIR_LOAD_TIME,
        until=REPAIR_LOAD_TIME.date(),
    )
    return get_changes_since(warehouse, state_before, [BLACKLIST, TERMINALS])


def late_snapshot_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending snapshots, apply their late-arriving parts and return the terminal history."""
    export = Export(spark, data_dir)
    warehouse = warehouse_copy(export)
    load_snapshots(warehouse, export.inbox())
    repairs.load_late_parts(
        warehouse, build_late_arrival_inbox(export, replacing=False), REPAIR_LOAD_TIME
    )
    return with_text_end(warehouse.read(TERMINALS))


def backdated_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fraud cases before loading the blacklist and dimensions, then return the case changes."""
    export = Export(spark, data_dir)
    warehouse = warehouse_copy(export)
    inbox = export.inbox()
    load_fact_feed(warehouse, inbox, TRANSACTION_FEED, NEXT_LOAD_TIME)
    report.write_case_table(warehouse)

    blacklist_files = find_loadable_files(warehouse, inbox, [BLACKLIST_FEED])
    Load(
        warehouse,
        NEXT_LOAD_TIME,
        inbox=inbox,
        files=blacklist_files,
        sources=export.sources(),
    ).run()
    load_snapshots(warehouse, inbox)
    return report.update_case_table(warehouse)
