"""Three Parquet table types with idempotent writes, so that a failed job can be rerun safely.

Spark commits a write with a ``_SUCCESS`` marker. Snapshots and batches are visible only once
committed, and a rerun overwrites an uncommitted directory. Concurrent writers are not supported.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from cardvigil.functions.times import day_of, build_day_filter
from cardvigil.operators.bloom import prefilter_by_keys
from cardvigil.operators.frames import collect_distinct_days, empty_frame, union_by_name
from cardvigil.operators.skew import lookup_join
from cardvigil.storage import files
from cardvigil.storage.scratch import pin

DAY_PARTITION_COLUMN = "day"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

MAX_BATCHES_SETTING = "spark.cardvigil.maxStateBatches"
DEFAULT_MAX_BATCHES = 64


@dataclass(frozen=True)
class Table(ABC):
    """A table at ``path``, partitioned by ``partitions`` and the date of the ``by_day`` column.

    ``base`` holds the table's initial rows. They are read in place and never modified.
    """

    spark: SparkSession
    path: str
    schema: StructType
    by_day: str | None = None
    partitions: Sequence[str] = ()
    base: DataFrame | None = None

    @abstractmethod
    def _folders(self) -> list[str]:
        """Return the directories that hold the table's current data."""

    @abstractmethod
    def _first_folder(self) -> str:
        """Return the directory in which the table is created."""

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self.base is not None or bool(self._folders())

    def create(self, template: DataFrame | None = None) -> None:
        """Create an empty table if none exists, using the columns of ``template`` if given."""
        if self.exists():
            return
        empty_df = (
            empty_frame(self.spark, self.schema)
            if template is None
            else template.limit(0)
        )
        self._save(empty_df, self._first_folder())
        if self._levels():
            # An empty partitioned write produces no files, so the schema would not be stored.
            self._save_empty(
                self._first_folder(), dict.fromkeys(self._levels(), NULL_PARTITION)
            )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read all rows, or only those for ``days``. A nonexistent table reads as empty."""
        folders = self._folders()
        return self._load(folders, days, with_base=not folders)

    def written_days(self) -> list[date]:
        """Return the partition dates in ascending order, without opening or listing data files."""
        return sorted(set(self._day_folders(self._folders()).values()))

    def stored_schema(self) -> StructType:
        """Return the schema inferred from the Parquet files rather than the declared one."""
        return self.spark.read.parquet(
            *self._folders(), recursiveFileLookup=True
        ).schema

    def _load(
        self, folders: Sequence[str], days: Sequence[date] | None, *, with_base: bool
    ) -> DataFrame:
        if days is not None:
            # Prune by path, because Spark would list every partition's files before pruning.
            day_glob = "{" + ",".join(map(date.isoformat, days)) + "}"
            folders = list(self._day_folders(folders, day_glob)) if days else []
        if folders:
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            rows = reader.parquet(*folders).selectExpr(*self.schema.names)
        else:
            rows = empty_frame(self.spark, self.schema)
        if not with_base or self.base is None:
            return rows
        base_df = (
            self.base
            if days is None
            else self.base.where(build_day_filter(self.by_day, days))
        )
        return union_by_name([rows, base_df])

    def _day_folders(
        self, folders: Sequence[str], day_glob: str = "????-??-??"
    ) -> dict[str, date]:
        pattern = (
            "".join(f"{name}=*/" for name in self.partitions)
            + f"{DAY_PARTITION_COLUMN}={day_glob}"
        )
        paths = [
            path
            for folder in folders
            for path in files.glob(self.spark, f"{folder}/{pattern}")
        ]
        return {path: date.fromisoformat(path.rpartition("=")[2]) for path in paths}

    def _save(self, rows: DataFrame, folder: str, overwrite: str = "static") -> None:
        rows = rows.selectExpr(*self.schema.names)
        if self.by_day:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            rows = rows.withColumn(DAY_PARTITION_COLUMN, day_of(self.by_day)).hint(
                "rebalance", DAY_PARTITION_COLUMN
            )
        writer = rows.write.option("partitionOverwriteMode", overwrite)
        writer.parquet(folder, mode="overwrite", partitionBy=self._levels())

    def _save_empty(self, folder: str, partition_spec: Mapping[str, object]) -> None:
        partition_path = "/".join(
            f"{name}={value}" for name, value in partition_spec.items()
        )
        empty_df = empty_frame(self.spark, self.schema).drop(*partition_spec)
        empty_df.write.parquet(f"{folder}/{partition_path}", mode="overwrite")

    def _levels(self) -> list[str]:
        return (
            [*self.partitions, DAY_PARTITION_COLUMN]
            if self.by_day
            else list(self.partitions)
        )


class OverwriteTable(Table):
    """A single directory overwritten in place. For recomputable data, such as staging tables."""

    def replace(self, rows: DataFrame) -> None:
        self._save(rows, self.path)

    def replace_days(self, rows: DataFrame, days: Sequence[date]) -> None:
        """Overwrite only the given day partitions, emptying those with no rows in the input."""
        rows = pin(rows.where(build_day_filter(self.by_day, days)), "days")
        self._save(rows, self.path, overwrite="dynamic")
        for day in set(days) - set(collect_distinct_days(rows, self.by_day)):
            self._save_empty(self.path, {DAY_PARTITION_COLUMN: day})

    def _folders(self) -> list[str]:
        return [self.path] if files.exists(self.spark, self.path) else []

    def _first_folder(self) -> str:
        return self.path


class _VersionedTable(Table):
    label: str

    def _folder(self, version: int | str) -> str:
        return f"{self.path}/{self.label}={version}"

    def _first_folder(self) -> str:
        return self._folder(0)

    def _begun(self) -> list[int]:
        return [
            int(path.rpartition("=")[2])
            for path in files.glob(self.spark, self._folder("*"))
        ]

    def _is_whole(self, version: int) -> bool:
        return files.exists(self.spark, f"{self._folder(version)}/_SUCCESS")

    def _last_whole(self, versions: Iterable[int]) -> int | None:
        return next(
            filter(self._is_whole, sorted(versions, key=abs, reverse=True)), None
        )

    def last_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return abs(self._last_whole(self._begun()) or 0)


class SnapshotTable(_VersionedTable):
    """Writes each snapshot to a new directory, so the previous one stays readable meanwhile."""

    label = "snapshot"

    def replace(self, rows: DataFrame) -> None:
        self._save(rows, self._folder(self.last_number() + 1))

    def read_at(self, version: int) -> DataFrame:
        """Read the table as of a version returned by ``last_number``."""
        return self._load(
            [self._folder(version)] if version else [], None, with_base=not version
        )

    def _folders(self) -> list[str]:
        latest_version = self._last_whole(self._begun())
        return [] if latest_version is None else [self._folder(latest_version)]


class BatchTable(_VersionedTable):
    """A table of numbered batches. Writing an existing batch ID overwrites that batch.

    The directory numbered ``-n`` is a *compaction*: it supersedes all rows before batch ``n``.
    """

    label = "batch"

    def write(self, batch_id: int, rows: DataFrame) -> None:
        self._save(rows, self._folder(batch_id))

    def append(self, rows: DataFrame) -> None:
        self.write(self.last_number() + 1, rows)

    def append_new(self, rows: DataFrame) -> None:
        """Append rows not already in the table. Stored rows are prefiltered to limit the shuffle."""
        if self.exists():
            if not (row_count := rows.count()):
                return
            row_hash = xxhash64(*self.schema.names)
            candidates = prefilter_by_keys(
                self.read(), row_hash, rows.select(row_hash.alias("key")), row_count
            )
            rows = lookup_join(rows, candidates.distinct(), self.schema.names, "anti")
        self.append(rows)

    def replace(self, rows: DataFrame) -> None:
        """Replace the whole table. Readers see the old rows until the new ones are committed."""
        self.write(-self.last_number() - 1, rows)

    def fold_before(
        self, batch_id: int, reduce_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the batches before ``batch_id`` once their count reaches the configured limit."""
        max_batches = int(
            self.spark.conf.get(MAX_BATCHES_SETTING, str(DEFAULT_MAX_BATCHES))
        )
        if sum(0 <= version < batch_id for version in self._numbers()) >= max_batches:
            previous_df = self.read_before(batch_id)
            self.write(-batch_id, reduce_fn(previous_df) if reduce_fn else previous_df)

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        return self._read(self._numbers(), days)

    def has_batch_before(self, batch_id: int) -> bool:
        return any(version < batch_id for version in self._numbers())

    def read_before(
        self, batch_id: int, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the batches before ``batch_id``, which an interrupted run may have written already."""
        return self._read(
            [version for version in self._numbers() if version < batch_id], days
        )

    def read_from(self, batch_id: int) -> DataFrame:
        """Read the rows added by the given batch and later ones."""
        versions = filter(
            self._is_whole,
            (version for version in self._begun() if version >= batch_id),
        )
        return self._load(list(map(self._folder, versions)), None, with_base=False)

    def _read(self, versions: Sequence[int], days: Sequence[date] | None) -> DataFrame:
        is_compacted = any(version < 0 for version in versions)
        return self._load(
            list(map(self._folder, versions)), days, with_base=not is_compacted
        )

    def _numbers(self) -> list[int]:
        """Return the IDs of the latest compaction, if any, and the committed batches after it."""
        versions = self._begun()
        compaction_id = (
            self._last_whole(version for version in versions if version < 0) or 0
        )
        batch_ids = sorted(
            filter(
                self._is_whole,
                (version for version in versions if version >= -compaction_id),
            )
        )
        return [compaction_id, *batch_ids] if compaction_id else batch_ids

    def _folders(self) -> list[str]:
        return [self._folder(version) for version in self._numbers()]
