"""Audits and repairs of warehouse tables and pending files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardvigil.audits import histories, transactions
from cardvigil.model import BANK_DIMENSIONS, CLIENTS, TRANSACTIONS, Dimension
from cardvigil.operators.frames import union_by_name
from cardvigil.operators.history import find_missing_keys_null_aware, build_change_log
from cardvigil.plans.maintenance import repair_stored_history
from cardvigil.queries.workspace import warehouse_copy, with_text_end
from cardvigil.sources.export import Export
from cardvigil.sources.inbox import TRANSACTION_FEED, list_pending_files
from cardvigil.sources.transactions import parse_lines
from cardvigil.storage.control import read_watermarks


def _with_source_name(dimension: Dimension, df: DataFrame) -> DataFrame:
    return df.select(lit(dimension.name).alias("source_name"), "*")


def deleted_keys_null_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active keys deleted from each source. As with NOT IN, a null source key yields none."""
    export = Export(spark, data_dir)

    def find_deleted_keys(dimension: Dimension) -> DataFrame:
        history = export.read(dimension)
        source_keys = export.source(dimension).keys()
        versions = find_missing_keys_null_aware(dimension, history, source_keys)
        return versions.select(col(dimension.key).alias("row_key"), "effective_from")

    return union_by_name(
        _with_source_name(dimension, find_deleted_keys(dimension))
        for dimension in BANK_DIMENSIONS
    )


def source_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that differ between the bank's source tables and the active history versions."""
    export = Export(spark, data_dir)
    watermarks = read_watermarks(
        export.marks(), [dimension.name for dimension in BANK_DIMENSIONS]
    )

    def detect_drift(dimension: Dimension) -> DataFrame:
        source = export.source(dimension).rows
        history = export.read(dimension)
        return histories.detect_source_drift(
            dimension, source, history, watermarks[dimension.name]
        )

    return union_by_name(
        _with_source_name(dimension, detect_drift(dimension))
        for dimension in BANK_DIMENSIONS
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the four SCD2 tables whose versions don't form one contiguous timeline."""
    return histories.find_integrity_violations(Export(spark, data_dir))


def repair_client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the client history as contiguous, non-overlapping versions and return it."""
    warehouse = warehouse_copy(Export(spark, data_dir))
    repair_stored_history(warehouse, CLIENTS)
    return with_text_end(warehouse.read(CLIENTS))


def client_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each client attribute change with its timestamp, old value and new value."""
    return build_change_log(CLIENTS, Export(spark, data_dir).read(CLIENTS))


def orphan_transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan transactions that the fraud report skips, by day and reason."""
    return transactions.count_orphans(Export(spark, data_dir))


def duplicate_transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids and report how their rows differ."""
    return transactions.find_duplicate_ids(Export(spark, data_dir).read(TRANSACTIONS))


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each pending transaction file before it is loaded."""
    export = Export(spark, data_dir)
    files = list_pending_files(export.inbox(), [TRANSACTION_FEED])
    parsed = parse_lines(export.inbox().lines(files))
    return transactions.audit_pending_files(files, parsed, export.read(TRANSACTIONS))
