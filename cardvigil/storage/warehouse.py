"""Access to the warehouse tables, all stored under one root directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cardvigil.model import (
    DAY,
    DIMENSIONS,
    FACTS,
    WATERMARKS_SCHEMA,
    REPORT_SCHEMA,
    TERMINALS,
    TIME,
    TRANSACTIONS,
    Dimension,
    Entity,
    build_schema,
)
from cardvigil.sources.export import Export
from cardvigil.storage import files
from cardvigil.storage.control import (
    LEDGER_SCHEMA,
    REJECTED_FILES_SCHEMA,
    REPORT_WATERMARK_KEY,
    FileLedger,
    WatermarkTable,
)
from cardvigil.storage.tables import BatchTable, OverwriteTable, SnapshotTable

BASE_MARKER_FILE = "_base"


class Warehouse:
    """A stateless handle to the tables under ``root``. All state is stored in that directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        base_path = files.read_text(spark, self.path(BASE_MARKER_FILE))
        self._base = Export(spark, base_path) if base_path else None

    @classmethod
    def copy_of(cls, export: Export, root: str) -> Warehouse:
        """Initialise a warehouse from an export's facts, dimension histories and watermarks.

        This is copy-on-write: the export is read in place and never modified, and only new
        batches and snapshots go under ``root``. No data is copied up front, whatever its size.
        """
        spark = export.spark
        if files.glob(spark, f"{root}/*"):
            raise FileExistsError(f"{root} is not empty")
        files.write_text(
            spark,
            f"{root}/{BASE_MARKER_FILE}",
            files.qualify_path(spark, export.folder),
        )
        return cls(spark, root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, entity: Entity) -> DataFrame:
        """Read an entity's fact table or dimension history."""
        if isinstance(entity, Dimension):
            return self.history(entity).read()
        return self.facts(entity).read().select(*entity.columns)

    def transactions_on(self, days: Sequence[date]) -> DataFrame:
        return self.facts(TRANSACTIONS).read(days).select(*TRANSACTIONS.columns)

    def latest_day(self) -> date | None:
        """Return the latest transaction date, from partition names and any later base export rows."""
        latest_loaded = max(self.facts(TRANSACTIONS).written_days(), default=None)
        latest_in_base = (
            self._base.latest_day(after=latest_loaded) if self._base else None
        )
        return latest_in_base or latest_loaded

    def state(self) -> dict[str, int]:
        """Return the latest version number of each fact table and dimension history."""
        tables = [*map(self.facts, FACTS), *map(self.history, DIMENSIONS)]
        return {table.name: table.last_number() for table in tables}

    def facts(self, entity: Entity) -> BatchTable:
        """Return a fact table. Loaded rows are partitioned by their source ``file_date``."""
        return BatchTable(
            self.spark,
            self.path(entity.table),
            build_schema(entity.schema, file_date=DAY),
            by_day="trans_date" if entity is TRANSACTIONS else None,
            partitions=["file_date"],
            base=self._seed(entity),
        )

    def history(self, dimension: Dimension) -> SnapshotTable:
        path = self.path(dimension.table)
        return SnapshotTable(
            self.spark, path, dimension.history_schema, base=self._seed(dimension)
        )

    def staging(self, entity: Entity) -> OverwriteTable:
        """Return the staging table for an entity's current batch."""
        path = self.path(f"stg_{entity.name}")
        if isinstance(entity, Dimension):
            return OverwriteTable(self.spark, path, entity.staging_schema)
        schema = build_schema(entity.schema, file_date=DAY)
        return OverwriteTable(self.spark, path, schema, partitions=["file_date"])

    def key_set(self, dimension: Dimension) -> OverwriteTable:
        """Return the table of all keys in the source when the current batch was extracted."""
        path = self.path(f"stg_{dimension.name}_del")
        return OverwriteTable(self.spark, path, dimension.schema[:1])

    def staging_tables(self) -> list[OverwriteTable]:
        return [
            *map(self.staging, (*FACTS, *DIMENSIONS)),
            *map(self.key_set, DIMENSIONS),
        ]

    def quarantine(self, name: str, schema: StructType) -> BatchTable:
        """Return a table of rejected input records and their rejection reasons."""
        return BatchTable(self.spark, self.path(f"quarantine_{name}"), schema)

    @property
    def mart(self) -> BatchTable:
        """The fraud events appended by the daily reports."""
        return BatchTable(self.spark, self.path("rep_fraud"), REPORT_SCHEMA, "event_dt")

    @property
    def rebuilt_mart(self) -> OverwriteTable:
        """The fraud events recomputed for every stored day."""
        return OverwriteTable(
            self.spark, self.path("rep_fraud_rebuilt"), REPORT_SCHEMA, "event_dt"
        )

    @property
    def load_marks(self) -> WatermarkTable:
        return self._marks("meta", col("table_name") != REPORT_WATERMARK_KEY)

    @property
    def report_marks(self) -> WatermarkTable:
        return self._marks("meta_rep", col("table_name") == REPORT_WATERMARK_KEY)

    @property
    def ledger(self) -> FileLedger:
        return FileLedger(
            BatchTable(self.spark, self.path("loaded_files"), LEDGER_SCHEMA),
            BatchTable(self.spark, self.path("refused_files"), REJECTED_FILES_SCHEMA),
        )

    @property
    def applied_snapshots(self) -> BatchTable:
        """Each loaded terminal snapshot, with the deletion time for terminals missing from it."""
        schema = build_schema(TERMINALS.staging_schema, file_date=DAY, deletes_at=TIME)
        return BatchTable(self.spark, self.path("terminal_snapshots"), schema)

    @property
    def terminals_at_start(self) -> SnapshotTable:
        """The baseline terminal history, before the first snapshot was applied."""
        return SnapshotTable(
            self.spark, self.path("terminals_at_start"), TERMINALS.history_schema
        )

    def _marks(self, name: str, base_filter: Column) -> WatermarkTable:
        base_df = self._base.marks().where(base_filter) if self._base else None
        return WatermarkTable(
            SnapshotTable(self.spark, self.path(name), WATERMARKS_SCHEMA, base=base_df)
        )

    def _seed(self, entity: Entity) -> DataFrame | None:
        return self._base.read(entity) if self._base else None
