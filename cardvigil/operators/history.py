"""Slowly changing dimensions (SCD Type 2): merge changes and deletions into a version history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cardvigil.functions.measures import null_as_false
from cardvigil.functions.times import moment, plus_seconds, format_time
from cardvigil.functions.versions import (
    any_field_differs,
    compute_effective_to,
    is_live,
    is_open,
)
from cardvigil.model import DELETED, NOT_DELETED, OPEN_END_TIME, Dimension
from cardvigil.operators.frames import max_row_per_key, union_by_name
from cardvigil.operators.sequences import Sequences
from cardvigil.operators.skew import find_hot_groups, lookup_join


def classify_changes(
    dimension: Dimension,
    history: DataFrame,
    batch: DataFrame,
    source_keys: DataFrame | None,
    run_time: datetime,
) -> DataFrame:
    """Classify the change that a batch makes to each key. Unchanged keys are omitted.

    ``batch`` holds changed rows with their ``update_dt``; only the latest row per key is used.
    ``source_keys`` holds every key that still exists, or is None if deletions are unknown. The
    three inputs are reduced to one row per key in a single aggregation, so duplicate keys never
    fan out. The result has the key, its ``current`` version, its ``incoming`` row, and:

    * ``opened_at``: the start of a live version, for a new, updated or reinserted key;
    * ``deleted_at``: the start of a tombstone, for a key deleted from the source;
    * ``stale``: whether the change is rejected for not being newer than the live version.
    """
    key = dimension.key
    attributes = dimension.attributes
    stored_version = struct("effective_from", *attributes, "deleted_flg")
    inputs = [
        history.where(is_open()).select(key, stored_version.alias("current")),
        batch.select(key, struct("update_dt", *attributes).alias("incoming")),
    ]
    in_source = lit(True)
    if source_keys is not None:
        inputs.append(source_keys.select(key, lit(True).alias("present")))
        in_source = null_as_false(F.max("present"))
    per_key = (
        union_by_name(inputs)
        .where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max("current").alias("current"),
            F.max("incoming").alias("incoming"),
            in_source.alias("present"),
        )
    )

    current = col("current")
    incoming = col("incoming")
    in_source = col("present")
    has_live_version = null_as_false(current.deleted_flg == NOT_DELETED)
    is_updated = (
        has_live_version
        & incoming.isNotNull()
        & any_field_differs(incoming, current, attributes)
    )
    is_newer = null_as_false(incoming.update_dt > current.effective_from)
    is_reinserted = ~has_live_version & in_source & incoming.isNotNull()
    opened_at = when(
        current.isNull() | (is_updated & is_newer), incoming.update_dt
    ).when(
        is_reinserted, _clamp_start_after(incoming.update_dt, current.effective_from)
    )
    # A row can be updated and then deleted between reading the batch and reading the source keys.
    live_since = coalesce("opened_at", when(has_live_version, current.effective_from))
    deleted_at = when(
        ~in_source & live_since.isNotNull(),
        _clamp_start_after(moment(run_time), live_since),
    )
    return (
        per_key.withColumns({"opened_at": opened_at, "stale": is_updated & ~is_newer})
        .withColumn("deleted_at", deleted_at)
        .where("opened_at IS NOT NULL OR deleted_at IS NOT NULL OR stale")
        .drop("present")
    )


def _clamp_start_after(start: Column, previous_start: Column) -> Column:
    """Clamp a start time so that the previous version lasts at least one second."""
    return greatest(start, plus_seconds(previous_start, 1))


def _build_versions(
    dimension: Dimension,
    changes: DataFrame,
    values: Column,
    start_col: str,
    end: Column,
    deleted_flag: str,
) -> DataFrame:
    return changes.where(col(start_col).isNotNull()).select(
        dimension.key,
        *[values[name].alias(name) for name in dimension.attributes],
        col(start_col).alias("effective_from"),
        end.alias("effective_to"),
        lit(deleted_flag).alias("deleted_flg"),
    )


def build_new_versions(dimension: Dimension, changes: DataFrame) -> DataFrame:
    end = compute_effective_to("deleted_at")
    return _build_versions(
        dimension, changes, col("incoming"), "opened_at", end, NOT_DELETED
    )


def build_tombstones(dimension: Dimension, changes: DataFrame) -> DataFrame:
    """Build an open tombstone version for each deleted key, with its latest attributes."""

    def get_attributes(struct_col: str) -> Column:
        return struct(
            *[col(struct_col)[name].alias(name) for name in dimension.attributes]
        )

    latest_values = when(isnull("opened_at"), get_attributes("current")).otherwise(
        get_attributes("incoming")
    )
    return _build_versions(
        dimension, changes, latest_values, "deleted_at", moment(OPEN_END_TIME), DELETED
    )


def get_next_version_starts(dimension: Dimension, changes: DataFrame) -> DataFrame:
    """Return each changed key with the start of its first new version as ``next_start``."""
    next_start = coalesce("opened_at", "deleted_at").alias("next_start")
    return changes.select(dimension.key, next_start).dropna()


def close_open_versions(
    dimension: Dimension, history: DataFrame, next_starts: DataFrame
) -> DataFrame:
    """Return the history with each changed key's open versions closed before its ``next_start``."""
    end = when(is_open(), compute_effective_to("next_start")).otherwise(
        col("effective_to")
    )
    joined = lookup_join(history, next_starts, [dimension.key])
    return joined.withColumn("effective_to", end).drop("next_start")


def apply_changes(
    dimension: Dimension, history: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply the output of ``classify_changes`` and return the full updated history."""
    existing_versions = close_open_versions(
        dimension, history, get_next_version_starts(dimension, changes)
    )
    return union_by_name(
        [
            existing_versions,
            build_new_versions(dimension, changes),
            build_tombstones(dimension, changes),
        ]
    )


def find_rejected_changes(
    dimension: Dimension, batch: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the batch rows that cannot be applied, each with a rejection ``reason``."""
    null_key_rows = batch.where(isnull(dimension.key)).withColumn(
        "reason", lit("null_key")
    )
    stale_rows = changes.where("stale").select(
        dimension.key, "incoming.*", lit("not_newer").alias("reason")
    )
    return null_key_rows.unionByName(stale_rows)


def find_missing_keys(
    dimension: Dimension, history: DataFrame, source: DataFrame
) -> DataFrame:
    """Return the live versions whose key is missing from the source."""
    live_versions = history.where(is_live())
    return live_versions.join(source.select(dimension.key), dimension.key, "left_anti")


def find_missing_keys_null_aware(
    dimension: Dimension, history: DataFrame, source: DataFrame
) -> DataFrame:
    """Return the live versions whose key is ``NOT IN`` the source, with SQL null semantics.

    Spark's own ``NOT IN`` broadcasts the key set regardless of its size. Two counts and a regular
    anti join give the same rows.
    """
    key = dimension.key
    key_counts = source.agg(
        struct(count("*").alias("keys"), count_if(isnull(key)).alias("unknown"))
    ).scalar()
    passes_null_check = (key_counts["keys"] == 0) | (
        (key_counts["unknown"] == 0) & isnotnull(key)
    )
    return find_missing_keys(dimension, history, source).where(passes_null_check)


def repair_history(dimension: Dimension, history: DataFrame) -> DataFrame:
    """Rebuild each key's history as contiguous versions, removing consecutive duplicates.

    Ties on start time are broken by preferring a tombstone, then the greatest attributes. Stored
    end times are ignored, and rows with a null key are dropped.
    """
    key = dimension.key
    keyed_rows = history.where(isnotnull(key))
    state_cols = ["deleted_flg", *dimension.attributes]
    state = struct(*state_cols)
    deduplicated = max_row_per_key(keyed_rows, [key, "effective_from"], state_cols)
    return (
        Sequences.split(
            deduplicated, [key], ["effective_from"], find_hot_groups(keyed_rows, [key])
        )
        .shift(previous=(state, -1))
        .where(~state.eqNullSafe(col("previous")))
        .shift(next_start=("effective_from", 1))
        .rows()
        .withColumn("effective_to", compute_effective_to("next_start"))
        .select(*dimension.history_schema.names)
    )


def build_change_log(dimension: Dimension, history: DataFrame) -> DataFrame:
    """Return one row per column changed between consecutive versions, with values as strings."""
    key = dimension.key
    tracked_cols = [*dimension.attributes, "deleted_flg"]
    order_cols = ["effective_from", "effective_to", *tracked_cols]
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            format_time(col("previous")[name]).alias("old_value"),
            format_time(name).alias("new_value"),
        )
        for name in tracked_cols
    ]
    return (
        Sequences.of(history.where(isnotnull(key)), [key], order_cols)
        .shift(previous=(struct(*tracked_cols), -1))
        .rows()
        .where(isnotnull("previous"))
        .select(
            key, col("effective_from").alias("changed_dt"), inline(array(*comparisons))
        )
        .where("NOT old_value <=> new_value")
    )
