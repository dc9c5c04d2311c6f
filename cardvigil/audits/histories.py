"""Integrity checks for SCD2 history tables and reconciliation against the bank's source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    when,
)

from cardvigil.functions.measures import to_indicator, null_as_false
from cardvigil.functions.times import seconds_between
from cardvigil.functions.versions import is_live, is_open
from cardvigil.model import DIMENSIONS, Dimension
from cardvigil.operators.frames import union_by_name
from cardvigil.operators.periods import EFFECTIVE_FROM, EFFECTIVE_TO
from cardvigil.operators.sequences import Sequences
from cardvigil.sources.bank import changed_after
from cardvigil.sources.export import DataStore


def find_integrity_violations(store: DataStore) -> DataFrame:
    """Find keys that are null, lack exactly one open version, or have gaps, overlaps or inverted periods."""
    keys = ["history_table", "row_key"]
    versions = union_by_name(
        store.read(d).selectExpr(
            f"'{d.table}' AS history_table",
            f"{d.key} AS row_key",
            EFFECTIVE_FROM,
            EFFECTIVE_TO,
        )
        for d in DIMENSIONS
    )
    gap_seconds = seconds_between("previous_to", EFFECTIVE_FROM)
    return (
        Sequences.of(versions, keys, [EFFECTIVE_FROM, EFFECTIVE_TO])
        .shift(previous_to=(EFFECTIVE_TO, -1))
        .rows()
        .groupBy(*keys)
        .agg(
            count("*").alias("versions"),
            count_if(is_open()).alias("open_versions"),
            count_if(col(EFFECTIVE_TO) < col(EFFECTIVE_FROM)).alias("inverted_rows"),
            count_if(gap_seconds > 1).alias("gap_rows"),
            count_if(gap_seconds < 1).alias("overlap_rows"),
        )
        .where(
            "row_key IS NULL OR open_versions != 1 OR inverted_rows + gap_rows + overlap_rows > 0"
        )
    )


def detect_source_drift(
    dimension: Dimension, source: DataFrame, history: DataFrame, watermark: datetime
) -> DataFrame:
    """Find keys that differ between a source table and the live versions in its history.

    ``will_extract`` flags keys that the next load will extract. Drift in other keys will persist.
    """

    def tag_origin(df: DataFrame, is_source: bool, will_extract: Column) -> DataFrame:
        return df.where(isnotnull(dimension.key)).select(
            *dimension.columns,
            to_indicator(lit(is_source)).alias("source_rows"),
            to_indicator(lit(not is_source)).alias("live_rows"),
            will_extract.alias("will_extract"),
        )

    aggregates = [
        F.sum("source_rows").alias("source_rows"),
        F.sum("live_rows").alias("live_rows"),
        bool_or("will_extract").alias("will_extract"),
    ]
    drift_type = (
        when(col("live_rows") == 0, "source_only")
        .when(col("source_rows") == 0, "history_only")
        .otherwise("differs")
    )
    return (
        tag_origin(source, True, null_as_false(changed_after(watermark)))
        .unionByName(tag_origin(history.where(is_live()), False, lit(False)))
        .groupBy(*dimension.columns)
        .agg(*aggregates)
        .groupBy(col(dimension.key).alias("row_key"))
        .agg(
            *aggregates,
            bool_or(least("source_rows", "live_rows") == 0).alias("one_sided"),
        )
        .where("one_sided")
        .select(
            "row_key",
            drift_type.alias("finding"),
            "source_rows",
            "live_rows",
            "will_extract",
        )
    )


def get_latest_change_times(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row with the staged row count, latest staged update and latest history version start."""
    combined = union_by_name(
        [staged.select("update_dt"), history.select(EFFECTIVE_FROM)]
    )
    return combined.agg(
        count("update_dt").alias("staged_rows"),
        F.max("update_dt").alias("staged_max"),
        F.max(EFFECTIVE_FROM).alias("history_max"),
    ).withColumn("latest_known", coalesce("staged_max", "history_max"))
