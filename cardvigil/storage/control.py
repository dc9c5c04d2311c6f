"""Control tables that track load progress: per-table watermarks and a ledger of loaded files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays

from cardvigil.functions.measures import null_as_false
from cardvigil.functions.times import moment
from cardvigil.model import (
    DAY,
    INITIAL_WATERMARK,
    LONG,
    WATERMARKS_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from cardvigil.operators.frames import literal_frame
from cardvigil.storage.tables import BatchTable, SnapshotTable

SCHEMA_NAME = "dwh"
REPORT_WATERMARK_KEY = "rep_fraud"

FILE_SCHEMA = build_schema(file_name=TEXT, feed=TEXT, file_date=DAY)
LEDGER_SCHEMA = build_schema(FILE_SCHEMA, load_no=LONG, loaded_dt=TIME)
REJECTED_FILES_SCHEMA = build_schema(FILE_SCHEMA, digest=LONG, tried_dt=TIME)


def _watermark_predicate(tables: Iterable[str]) -> Column:
    return null_as_false(
        (col("schema_name") == SCHEMA_NAME) & col("table_name").isin(list(tables))
    )


def read_watermarks(
    control_df: DataFrame, tables: Iterable[str]
) -> dict[str, datetime]:
    """Return each table's watermark. A missing or null value means the table was never loaded."""
    watermarks = dict.fromkeys(tables, INITIAL_WATERMARK)
    for row in control_df.where(_watermark_predicate(watermarks)).collect():
        watermarks[row.table_name] = row.last_update_dt or INITIAL_WATERMARK
    return watermarks


@dataclass(frozen=True)
class WatermarkTable:
    """A control table with one watermark per table."""

    table: SnapshotTable

    def read(self, tables: Iterable[str]) -> dict[str, datetime]:
        return read_watermarks(self.table.read(), tables)

    def frame(self) -> DataFrame:
        """Return the ``table_name`` and ``last_update_dt`` of every stored watermark."""
        return (
            self.table.read()
            .where(col("schema_name") == SCHEMA_NAME)
            .drop("schema_name")
        )

    def get(self, table: str) -> datetime:
        return self.read([table])[table]

    def advance(self, updates: Mapping[str, datetime | None]) -> None:
        """Upsert watermarks, never moving one backwards or to null. Other rows are unchanged."""
        updates = {
            table: watermark
            for table, watermark in updates.items()
            if watermark is not None
        }
        if not updates:
            return
        # A control table has one row per table, so a single task and a single file are enough.
        current_df = self.table.read()
        update_rows = [
            (SCHEMA_NAME, table, watermark) for table, watermark in updates.items()
        ]
        merged_df = (
            current_df.where(_watermark_predicate(updates))
            .unionByName(
                literal_frame(self.table.spark, update_rows, WATERMARKS_SCHEMA)
            )
            .coalesce(1)
            .groupBy("schema_name", "table_name")
            .agg(F.max("last_update_dt").alias("last_update_dt"))
        )
        self.table.replace(
            current_df.where(~_watermark_predicate(updates))
            .unionByName(merged_df)
            .coalesce(1)
        )


@dataclass(frozen=True)
class FileLedger:
    """A ledger of loaded files. Recording the files is the final step that commits a load.

    ``refused`` holds the rejected workbooks, with a digest of their delivery.
    """

    table: BatchTable
    refused: BatchTable

    def next_load_numbers(self, feeds: Iterable[str]) -> dict[str, int]:
        """Return each feed's next load number, which is stable until that load is recorded."""
        last_loads = {}
        if self.table.exists():
            last_loads = dict(
                self.table.read().groupBy("feed").agg(F.max("load_no")).collect()
            )
        return {feed: last_loads.get(feed, 0) + 1 for feed in feeds}

    def last_file_date(self, feed: str) -> date | None:
        if not self.table.exists():
            return None
        return (
            self.table.read()
            .where(col("feed") == feed)
            .agg(F.max("file_date"))
            .first()[0]
        )

    def last_run_time(self) -> datetime | None:
        runs_df = (
            self.table.read()
            .select("loaded_dt")
            .union(self.refused.read().select("tried_dt"))
        )
        return runs_df.agg(F.max("loaded_dt")).first()[0]

    def record(
        self, files: DataFrame, load_numbers: Mapping[str, int], run_time: datetime
    ) -> None:
        load_no_by_feed = map_from_arrays(
            lit(list(load_numbers)), lit(list(load_numbers.values()))
        )
        audit_cols = {
            "load_no": load_no_by_feed[col("feed")].cast("long"),
            "loaded_dt": moment(run_time),
        }
        self.table.append(files.withColumns(audit_cols))
