"""Maintain an SCD Type 2 history from a change stream, with one version per change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from cardvigil.functions.versions import compute_effective_to, is_live
from cardvigil.model import NOT_DELETED, Dimension
from cardvigil.operators.frames import max_row_per_key
from cardvigil.operators.history import close_open_versions
from cardvigil.operators.sequences import Sequences
from cardvigil.operators.skew import find_hot_groups, lookup_join
from cardvigil.storage.changelog import ChangeLog
from cardvigil.storage.scratch import pin
from cardvigil.storage.tables import BatchTable
from cardvigil.streaming.job import StreamJob


def versions_from_changes(
    dimension: Dimension, changes: DataFrame, base_history: DataFrame
) -> DataFrame:
    """Build the SCD Type 2 versions that follow each key's stored history.

    Only changes later than every stored version of their key apply. A change creates no version if
    it duplicates the previous change or, for a key's first change, a stored live version.
    """
    key = dimension.key
    attributes = dimension.attributes
    latest_starts = base_history.groupBy(key).agg(
        F.max("effective_from").alias("stored_until")
    )
    newer_changes = lookup_join(changes, latest_starts, [key]).where(
        "stored_until IS NULL OR update_dt > stored_until"
    )
    live_versions = base_history.where(is_live()).select(
        *dimension.columns, lit(True).alias("is_stored")
    )
    deduped_df = max_row_per_key(newer_changes, [key, "update_dt"], attributes)
    deduped_df = lookup_join(deduped_df, live_versions.distinct(), dimension.columns)

    current = struct(*attributes)
    previous = col("previous")
    has_changed = when(previous.isNull(), isnull("is_stored")).otherwise(
        current != previous
    )
    return (
        Sequences.split(
            deduped_df, [key], ["update_dt"], find_hot_groups(changes, [key])
        )
        .shift(previous=(current, -1))
        .where(has_changed)
        .shift(next_start=("update_dt", 1))
        .rows()
        .select(
            *dimension.columns,
            col("update_dt").alias("effective_from"),
            compute_effective_to("next_start").alias("effective_to"),
            lit(NOT_DELETED).alias("deleted_flg"),
        )
    )


class VersionStream(StreamJob):
    """Upserts an unordered stream of staging rows into ``history``, a copy of a stored history.

    A late change may fall between two earlier ones, so all changes are retained and versions are
    recomputed for every key in the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dimension: Dimension,
        base_history: DataFrame,
    ):
        super().__init__(spark, root)
        self.dimension = dimension
        self.stored = base_history
        self.changes = BatchTable(spark, f"{root}/changes", dimension.staging_schema)
        self.history = ChangeLog(
            spark,
            f"{root}/{dimension.table}",
            dimension.history_schema,
            base=base_history,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        key = self.dimension.key
        self.changes.write(
            batch_id, batch_df.where(isnotnull(key) & isnotnull("update_dt"))
        )
        self.changes.fold_before(batch_id)
        affected_keys = self.changes.read_from(batch_id).select(key).distinct()

        def filter_affected(df: DataFrame) -> DataFrame:
            return lookup_join(df, affected_keys, [key], "semi")

        base_history = filter_affected(self.stored)
        versions = versions_from_changes(
            self.dimension, filter_affected(self.changes.read()), base_history
        )
        versions = pin(versions, "versions")
        next_starts = versions.groupBy(key).agg(
            F.min("effective_from").alias("next_start")
        )
        updated_history = close_open_versions(
            self.dimension, base_history, next_starts
        ).unionByName(versions)
        self.history.revise(
            batch_id,
            filter_affected(self.history.read_before(batch_id)),
            updated_history,
        )

    def new_versions(self) -> DataFrame:
        """Return the versions in ``history`` that were created by the stream."""
        join_keys = [self.dimension.key, "effective_from"]
        return lookup_join(
            self.history.read(),
            self.stored.select(*join_keys).distinct(),
            join_keys,
            "anti",
        )
