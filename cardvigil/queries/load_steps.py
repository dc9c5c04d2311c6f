"""Intermediate results of the next load, for validating a load before or after it runs.

Most queries reuse the load's operators. The load compares a batch with its history in a single
aggregation, so the three side-by-side views use joins that exist only for inspection.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct

from cardvigil.audits.histories import get_latest_change_times
from cardvigil.audits.loads import compute_daily_growth
from cardvigil.functions.parsing import parse_any_time
from cardvigil.functions.times import format_time
from cardvigil.functions.versions import (
    any_field_differs,
    compute_effective_to,
    is_live,
)
from cardvigil.model import BANK_DIMENSIONS, CLIENTS, TRANSACTIONS, Dimension
from cardvigil.operators import history as versioning
from cardvigil.operators.facts import select_new_rows
from cardvigil.operators.frames import union_by_name
from cardvigil.plans.load import Load, plan_loads_by_date, find_loadable_files
from cardvigil.queries.loading import read_pending_lines
from cardvigil.queries.workspace import (
    NEXT_LOAD_TIME,
    create_empty_warehouse,
    warehouse_copy,
    with_text_end,
)
from cardvigil.sources.bank import change_time
from cardvigil.sources.export import Export
from cardvigil.sources.inbox import (
    FEEDS,
    TRANSACTION_FEED,
    build_manifest,
    get_oldest_files,
    list_pending_files,
)
from cardvigil.sources.transactions import parse_lines, get_valid_rows


def file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date parsed from each feed file's name."""
    return build_manifest(Export(spark, data_dir).inbox()).select(
        "file_name", "file_date"
    )


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files per feed and date, with the date formatted as an ISO string."""
    manifest = build_manifest(Export(spark, data_dir).inbox())
    grouped = manifest.groupBy("feed", format_time("file_date").alias("iso_date"))
    return grouped.agg(count("*").alias("files"))


def next_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that the next load will process."""
    return get_oldest_files(list_pending_files(Export(spark, data_dir).inbox()))


def files_left_waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files still pending after the next load's files are recorded in the ledger."""
    warehouse = create_empty_warehouse(spark)
    inbox = Export(spark, data_dir).inbox()
    ledger = warehouse.ledger
    batch_files = get_oldest_files(find_loadable_files(warehouse, inbox))
    ledger.record(batch_files, ledger.next_load_numbers(FEEDS), NEXT_LOAD_TIME)
    return find_loadable_files(warehouse, inbox)


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, strictly parsed and leniently parsed timestamp of each pending line."""
    parsed = parse_lines(read_pending_lines(Export(spark, data_dir)))
    lenient_time = parse_any_time(col("time_text")).alias("lenient_time")
    return parsed.select(
        "file_name", "line_no", "time_text", "trans_date", lenient_time
    )


def parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed amount of each pending line."""
    parsed = parse_lines(read_pending_lines(Export(spark, data_dir)))
    return parsed.select("file_name", "line_no", "amount_text", "amt")


def last_staged_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each pending date in order and return the final transaction staging table."""
    warehouse = create_empty_warehouse(spark)
    for load in plan_loads_by_date(
        warehouse, Export(spark, data_dir).inbox(), [TRANSACTION_FEED]
    ):
        load.stage()
    return warehouse.staging(TRANSACTIONS).read()


def unseen_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending rows that would be appended, with their source file metadata."""
    export = Export(spark, data_dir)
    incoming = get_valid_rows(parse_lines(read_pending_lines(export)))
    return select_new_rows(incoming, export.read(TRANSACTIONS), TRANSACTIONS.key)


def growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each pending date in order and return fact table growth per transaction day."""
    export = Export(spark, data_dir)
    warehouse = warehouse_copy(export)
    for load in plan_loads_by_date(warehouse, export.inbox(), [TRANSACTION_FEED]):
        load.run()
    return compute_daily_growth(warehouse)


def _union_source_views(build_view: Callable[[Dimension], DataFrame]) -> DataFrame:
    """Union the card, account and client views, renaming each key column to ``row_key``."""
    return union_by_name(
        build_view(dimension)
        .select(lit(dimension.name).alias("source_name"), "*")
        .withColumnRenamed(dimension.key, "row_key")
        for dimension in BANK_DIMENSIONS
    )


def source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all keys currently present in the bank tables."""
    return _union_source_views(
        lambda dimension: Export(spark, data_dir).source(dimension).keys()
    )


def change_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last-modified time of each row in the bank tables."""
    export = Export(spark, data_dir)
    changed_at = change_time().alias("changed")
    return _union_source_views(
        lambda d: export.source(d).rows.select(d.key, changed_at)
    )


def latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank table's latest extracted change time, or else its latest version start."""
    export = Export(spark, data_dir)
    return _union_source_views(
        lambda d: get_latest_change_times(export.changes(d), export.read(d))
    )


def vanished_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active versions whose key was deleted from the bank tables."""
    export = Export(spark, data_dir)

    def find_deleted_keys(dimension: Dimension) -> DataFrame:
        history = export.read(dimension)
        keys = export.source(dimension).keys()
        versions = versioning.find_missing_keys(dimension, history, keys)
        return versions.select(dimension.key, "effective_from")

    return _union_source_views(find_deleted_keys)


def _classify_export_changes(export: Export, dimension: Dimension) -> DataFrame:
    batch = export.changes(dimension)
    keys = export.source(dimension).keys()
    return versioning.classify_changes(
        dimension, export.read(dimension), batch, keys, NEXT_LOAD_TIME
    )


def merge_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version start or deletion time for each bank key that the merge changes."""
    classify = partial(_classify_export_changes, Export(spark, data_dir))
    time_columns = ["opened_at", "deleted_at"]
    return _union_source_views(
        lambda d: classify(d).select(d.key, *time_columns)
    ).dropna("all", subset=time_columns)


def version_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each changed bank key's next version start and the end time for its open versions."""
    classify = partial(_classify_export_changes, Export(spark, data_dir))
    next_starts = _union_source_views(
        lambda dimension: versioning.get_next_version_starts(
            dimension, classify(dimension)
        )
    )
    return next_starts.withColumn("previous_end", compute_effective_to("next_start"))


def marks_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank tables' watermarks after merging their changes."""
    export = Export(spark, data_dir)
    warehouse = warehouse_copy(export)
    Load(warehouse, NEXT_LOAD_TIME, sources=export.sources()).run()
    table_names = [dimension.name for dimension in BANK_DIMENSIONS]
    return warehouse.load_marks.frame().where(col("table_name").isin(table_names))


def changed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client rows that the next load will extract."""
    return Export(spark, data_dir).changes(CLIENTS)


def live_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all active (open and not deleted) client versions."""
    active = Export(spark, data_dir).read(CLIENTS).where(is_live())
    return active.select(*CLIENTS.columns, "effective_from")


def _get_incoming_and_current_clients(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return each client's latest extracted row (``incoming``) and active version (``current``)."""

    def get_latest_per_client(df: DataFrame, time_column: str, alias: str) -> DataFrame:
        grouped = df.where(isnotnull(CLIENTS.key)).groupBy(CLIENTS.key)
        return grouped.agg(F.max(struct(time_column, *CLIENTS.attributes)).alias(alias))

    return (
        get_latest_per_client(
            changed_clients(spark, data_dir), "update_dt", "incoming"
        ),
        get_latest_per_client(
            live_clients(spark, data_dir), "effective_from", "current"
        ),
    )


def client_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join extracted and active clients, returning each side's latest timestamp."""
    incoming, current = _get_incoming_and_current_clients(spark, data_dir)
    joined = incoming.join(current, CLIENTS.key, "full")
    return joined.select(CLIENTS.key, "incoming.update_dt", "current.effective_from")


def touched_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extracted clients with an active version, flagging whether any attribute differs."""
    incoming, current = _get_incoming_and_current_clients(spark, data_dir)
    has_changed = any_field_differs(col("incoming"), col("current"), CLIENTS.attributes)
    return incoming.join(current, CLIENTS.key).select(
        CLIENTS.key, has_changed.alias("differs")
    )


def edited_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted client rows that differ from the active version."""
    incoming, current = _get_incoming_and_current_clients(spark, data_dir)
    has_changed = any_field_differs(col("incoming"), col("current"), CLIENTS.attributes)
    return (
        incoming.join(current, CLIENTS.key)
        .where(has_changed)
        .select(CLIENTS.key, "incoming.*")
    )


def next_client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new versions for updated and reactivated clients."""
    existing_clients = _classify_export_changes(Export(spark, data_dir), CLIENTS).where(
        isnotnull("current")
    )
    return with_text_end(versioning.build_new_versions(CLIENTS, existing_clients))


def first_client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new versions for clients without an open version."""
    new_clients = _classify_export_changes(Export(spark, data_dir), CLIENTS).where(
        isnull("current")
    )
    return with_text_end(versioning.build_new_versions(CLIENTS, new_clients))


def client_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new tombstones for clients deleted from the source."""
    changes = _classify_export_changes(Export(spark, data_dir), CLIENTS)
    return with_text_end(versioning.build_tombstones(CLIENTS, changes))


def _get_closed_client_versions(export: Export, change_column: str) -> DataFrame:
    next_starts = versioning.get_next_version_starts(
        CLIENTS,
        _classify_export_changes(export, CLIENTS).where(isnotnull(change_column)),
    )
    active = export.read(CLIENTS).where(is_live())
    return versioning.close_open_versions(CLIENTS, active, next_starts).where(
        ~is_live()
    )


def client_versions_ended_by_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active client versions closed by an update, with their new ``effective_to``."""
    return _get_closed_client_versions(Export(spark, data_dir), "opened_at")


def client_versions_ended_by_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active client versions closed by a deletion, with their new ``effective_to``."""
    return _get_closed_client_versions(Export(spark, data_dir), "deleted_at")
