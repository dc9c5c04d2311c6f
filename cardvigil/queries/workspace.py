"""Temporary warehouses and fixed run timestamps for running jobs against an export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardvigil.functions.times import format_time
from cardvigil.sources.export import Export
from cardvigil.storage.scratch import scratch_path
from cardvigil.storage.warehouse import Warehouse

# Run times of the last load included in the export, its report, and the next day's load.
LAST_LOAD_TIME = datetime(2024, 3, 30, 10, 0)
REPORT_TIME = datetime(2024, 3, 30, 10, 5)
NEXT_LOAD_TIME = datetime(2024, 3, 31, 10, 0)
# Run time of the load after the senders' repaired lines and late files have arrived.
REPAIR_LOAD_TIME = datetime(2024, 4, 4, 10, 0)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def warehouse_copy(export: Export) -> Warehouse:
    return Warehouse.copy_of(export, scratch_path(export.spark, "warehouse"))


def with_text_end(df: DataFrame, end_col: str = "effective_to") -> DataFrame:
    """Format the period end as a string, since pandas can't hold the year-9999 sentinel."""
    return df.withColumn(end_col, format_time(end_col))
