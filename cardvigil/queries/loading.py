"""Queries that run the daily load's stages, one input at a time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardvigil.audits.histories import get_latest_change_times
from cardvigil.audits.transactions import compute_control_totals
from cardvigil.functions.times import moment
from cardvigil.model import (
    ACCOUNTS,
    BANK_DIMENSIONS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTION_WIDTHS,
    TRANSACTIONS,
    Dimension,
)
from cardvigil.operators.frames import union_by_name
from cardvigil.plans import staging
from cardvigil.plans.load import Load, load_fact_feed, load_snapshots
from cardvigil.plans.maintenance import copy_transactions_by_day
from cardvigil.queries.workspace import (
    NEXT_LOAD_TIME,
    create_empty_warehouse,
    warehouse_copy,
    with_text_end,
)
from cardvigil.session import run_concurrently
from cardvigil.sources.database import Database, embedded_database
from cardvigil.sources.export import Export
from cardvigil.sources.inbox import (
    BLACKLIST_FEED,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    build_manifest,
    flag_next_files,
    get_oldest_files,
    list_pending_files,
)
from cardvigil.sources.transactions import parse_lines, get_valid_rows
from cardvigil.storage.scratch import pin


def read_pending_lines(export: Export) -> DataFrame:
    inbox = export.inbox()
    return inbox.lines(list_pending_files(inbox, [TRANSACTION_FEED]))


def _read_pending_workbooks(export: Export, feed: str) -> DataFrame:
    inbox = export.inbox()
    return inbox.workbooks(list_pending_files(inbox, [feed]))


def feed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivered feed file with its status and whether it is in the next load."""
    return flag_next_files(
        build_manifest(Export(spark, data_dir).inbox()), col("file_status") == "pending"
    )


def read_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the pending transaction files and return their valid lines as typed rows."""
    lines = read_pending_lines(Export(spark, data_dir))
    return staging.stage_transactions(create_empty_warehouse(spark), lines)


def transaction_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from pending transaction files and return the quarantine table."""
    warehouse = create_empty_warehouse(spark)
    staging.quarantine_lines(
        warehouse, parse_lines(read_pending_lines(Export(spark, data_dir)))
    )
    return staging.get_line_quarantine(warehouse).read()


def read_terminal_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the pending terminal workbooks and return their rows."""
    workbooks = _read_pending_workbooks(Export(spark, data_dir), TERMINAL_FEED)
    return staging.stage_terminals(create_empty_warehouse(spark), workbooks).rows


def read_blacklist_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the pending blacklist workbooks and return the rows with a valid date."""
    workbooks = _read_pending_workbooks(Export(spark, data_dir), BLACKLIST_FEED)
    return staging.stage_blacklist(create_empty_warehouse(spark), workbooks).rows


def extract_source_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the changes and keys of the three bank tables and return the staged changes."""
    export = Export(spark, data_dir)
    warehouse = warehouse_copy(export)
    tasks = [
        partial(staging.stage_source, warehouse, source) for source in export.sources()
    ]
    return union_by_name(
        changes.selectExpr(
            f"'{d.name}' AS source_name", f"{d.key} AS row_key", "update_dt"
        )
        for d, changes in zip(BANK_DIMENSIONS, run_concurrently(spark, tasks))
    )


def stage_transactions_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Overwrite a database staging table with the oldest pending transactions and read it back."""
    database = database or embedded_database(spark)
    inbox = Export(spark, data_dir).inbox()
    lines = inbox.lines(get_oldest_files(list_pending_files(inbox, [TRANSACTION_FEED])))
    valid_rows = get_valid_rows(parse_lines(lines)).select(*TRANSACTIONS.columns)
    database.replace_rows("stg_transactions", valid_rows, TRANSACTION_WIDTHS)
    return database.read(
        "stg_transactions", TRANSACTIONS.schema, split_by='"trans_date"'
    )


def load_transaction_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending transaction files and return the rows appended to the fact table."""
    export = Export(spark, data_dir)
    warehouse = warehouse_copy(export)
    load_fact_feed(warehouse, export.inbox(), TRANSACTION_FEED, NEXT_LOAD_TIME)
    return warehouse.facts(TRANSACTIONS).read_from(1)


def load_blacklist_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending blacklist files and return the full blacklist table."""
    export = Export(spark, data_dir)
    warehouse = warehouse_copy(export)
    load_fact_feed(warehouse, export.inbox(), BLACKLIST_FEED, NEXT_LOAD_TIME)
    return warehouse.facts(BLACKLIST).read()


def _load_history(export: Export, dimension: Dimension) -> DataFrame:
    warehouse = warehouse_copy(export)
    Load(warehouse, NEXT_LOAD_TIME, sources=[export.source(dimension)]).run()
    return with_text_end(warehouse.read(dimension))


def load_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changed and deleted cards and return the full SCD2 card history."""
    return _load_history(Export(spark, data_dir), CARDS)


def load_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changed and deleted accounts and return the full SCD2 account history."""
    return _load_history(Export(spark, data_dir), ACCOUNTS)


def load_client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changed and deleted clients and return the full SCD2 client history."""
    return _load_history(Export(spark, data_dir), CLIENTS)


def load_terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending terminal snapshots in order and return the full SCD2 terminal history."""
    export = Export(spark, data_dir)
    warehouse = warehouse_copy(export)
    load_snapshots(warehouse, export.inbox())
    return with_text_end(warehouse.read(TERMINALS))


def advance_load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each bank table's watermark to its latest change and return old and new values."""
    export = Export(spark, data_dir)
    watermarks = warehouse_copy(export).load_marks
    old_watermarks = watermarks.read(dimension.name for dimension in BANK_DIMENSIONS)

    def get_progress(dimension: Dimension) -> DataFrame:
        watermark = old_watermarks[dimension.name]
        latest_times = get_latest_change_times(
            export.source(dimension).changes(watermark), export.read(dimension)
        )
        table_name = lit(dimension.name).alias("table_name")
        return latest_times.select(table_name, moment(watermark).alias("old_mark"), "*")

    progress = pin(union_by_name(map(get_progress, BANK_DIMENSIONS)), "progress")
    watermarks.advance(
        {row.table_name: row.staged_max or row.old_mark for row in progress.collect()}
    )
    return progress.join(
        watermarks.frame().withColumnRenamed("last_update_dt", "new_mark"), "table_name"
    )


def copy_facts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the transactions into a table partitioned by day and return its control totals."""
    partitioned_table = copy_transactions_by_day(
        warehouse_copy(Export(spark, data_dir))
    )
    return compute_control_totals(partitioned_table.read())
