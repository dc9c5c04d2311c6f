"""Reader for a directory of Parquet tables exported from a warehouse and its source systems."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cardvigil.functions.times import day_of, end_of_day, moment, build_day_filter
from cardvigil.model import (
    BANK_DIMENSIONS,
    LINES_SCHEMA,
    WATERMARKS_SCHEMA,
    TRANSACTIONS,
    WORKBOOKS_SCHEMA,
    Dimension,
    Entity,
)
from cardvigil.session import run_concurrently
from cardvigil.sources.bank import DataFrameSource
from cardvigil.sources.inbox import TableInbox
from cardvigil.storage.control import read_watermarks

MAX_BATCH_BYTES_SETTING = "spark.cardvigil.maxBatchBytes"
BATCH_BYTES_PER_CORE = 128 << 20


class DataStore(Protocol):
    """The read interface used by reports, implemented by ``Export`` and ``Warehouse``."""

    spark: SparkSession

    def read(self, entity: Entity) -> DataFrame:
        """Read a fact table or a dimension's history table."""

    def transactions_on(self, days: Sequence[date]) -> DataFrame:
        """Return the transactions for the given dates without scanning other dates."""

    def latest_day(self) -> date | None:
        """Return the latest transaction date."""


def get_latest_transactions(store: DataStore) -> DataFrame:
    """Return the transactions for the latest stored date, which may not be today."""
    day = store.latest_day()
    return store.transactions_on([day] if day else [])


@dataclass(frozen=True)
class Export:
    """Tables stored at ``<folder>/<table>.parquet``, each a single file or a directory."""

    spark: SparkSession
    folder: str

    def table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, schema: StructType) -> DataFrame:
        """Read a table as a file stream, capping the micro-batch size regardless of backlog."""
        max_bytes = self.spark.conf.get(MAX_BATCH_BYTES_SETTING, None)
        max_bytes = (
            max_bytes
            or BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        # The streaming file source accepts a single file only if its path is a glob pattern.
        pattern = f"{self.folder}/{{{name}}}.parquet"
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", max_bytes
        )
        return reader.parquet(pattern)

    def read(self, entity: Entity) -> DataFrame:
        schema = (
            entity.history_schema if isinstance(entity, Dimension) else entity.schema
        )
        return self.table(entity.table, schema)

    def transactions_on(self, days: Sequence[date]) -> DataFrame:
        return self.read(TRANSACTIONS).where(build_day_filter("trans_date", days))

    def latest_day(self, after: date | None = None) -> date | None:
        df = self.read(TRANSACTIONS)
        if after:
            df = df.where(col("trans_date") > moment(end_of_day(after)))
        return df.agg(day_of(F.max("trans_date"))).first()[0]

    def source(self, dimension: Dimension) -> DataFrameSource:
        """Read the bank's operational card, account or client table with its actual schema."""
        df = self.spark.read.parquet(f"{self.folder}/bank_{dimension.name}.parquet")
        return DataFrameSource(dimension, df)

    def sources(self) -> list[DataFrameSource]:
        return run_concurrently(
            self.spark, [partial(self.source, d) for d in BANK_DIMENSIONS]
        )

    def marks(self) -> DataFrame:
        return self.table("load_marks", WATERMARKS_SCHEMA)

    def mark(self, table: str) -> datetime:
        return read_watermarks(self.marks(), [table])[table]

    def changes(self, dimension: Dimension) -> DataFrame:
        """Return a bank table's changes since its watermark as staging rows."""
        return self.source(dimension).changes(self.mark(dimension.name))

    def change_stream(self, dimension: Dimension) -> DataFrame:
        df = self.stream(f"bank_{dimension.name}", self.source(dimension).rows.schema)
        return DataFrameSource(dimension, df).changes(self.mark(dimension.name))

    def inbox(self) -> TableInbox:
        return TableInbox(
            lambda: self.table("transaction_lines", LINES_SCHEMA),
            lambda: self.table("feed_workbooks", WORKBOOKS_SCHEMA),
        )
