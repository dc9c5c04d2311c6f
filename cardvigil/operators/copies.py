"""Run-length encoding of identical rows, so heavily duplicated rows are joined and sorted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, when, zeroifnull

from cardvigil.operators.skew import HotGroups
from cardvigil.storage.scratch import pin

# Maximum number of rows generated per chunk when expanding duplicates.
CHUNK = 10_000


def compress_duplicates(
    df: DataFrame, hot_groups: HotGroups | None, leading: int, trailing: int
) -> DataFrame:
    """Run-length encode duplicate rows in the hot groups, storing the count in ``copies``.

    The first ``leading`` and last ``trailing`` rows of each run stay separate, because their window
    frames include rows outside the run. The frames of the remaining rows contain only duplicates,
    so those rows collapse into one. ``copy_no`` preserves the order within a run.
    """
    defaults = {"copy_no": lit(1), "copies": lit(1).cast("long")}
    if not hot_groups:
        return df.withColumns(defaults)
    max_run_rows = leading + 1 + trailing
    extra_copies = when(
        col("copy_no") == leading + 1, greatest(col("count") - max_run_rows, lit(0))
    )
    compressed = (
        df.where(hot_groups.member)
        .groupBy(*df.columns)
        .count()
        .withColumn(
            "copy_no", expr(f"explode(sequence(1, int(least(count, {max_run_rows}))))")
        )
        .withColumn("copies", 1 + zeroifnull(extra_copies))
        .drop("count")
    )
    return (
        df.where(~hot_groups.member)
        .withColumns(defaults)
        .unionByName(pin(compressed, "folded"))
    )


def expand_duplicates(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repeat each row ``copies`` times in parallel, adding a zero-based ``copy_offset``."""
    chunks = df.where("copies > 1").withColumn(
        "_start", expr(f"explode(sequence(0L, copies - 1, {CHUNK}L))")
    )
    offsets = expr(f"explode(sequence(_start, least(_start + {CHUNK}, copies) - 1))")
    expanded = (
        chunks.repartition(num_partitions)
        .withColumn("copy_offset", offsets)
        .drop("_start")
    )
    return (
        df.where("copies = 1").withColumn("copy_offset", lit(0)).unionByName(expanded)
    )
