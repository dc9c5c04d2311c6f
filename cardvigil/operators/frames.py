"""Small helpers for building and reducing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, isnotnull, lit, struct, when
from pyspark.sql.types import StructType

from cardvigil.functions.measures import any_of
from cardvigil.functions.times import day_of, moment


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame of literals without the Python workers ``createDataFrame`` needs."""

    def to_struct(values: Sequence) -> Column:
        literals = [moment(v) if isinstance(v, datetime) else lit(v) for v in values]
        return struct(
            *[v.cast(f.dataType).alias(f.name) for v, f in zip(literals, schema)]
        )

    if not rows:
        return empty_frame(spark, schema)
    return spark.range(0, 1, 1, 1).select(inline(array(*map(to_struct, rows))))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_labels(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit a labelled copy of each row for every condition it matches, in a single pass."""
    labels = array(*[when(condition, label) for label, condition in conditions.items()])
    labelled = df.where(any_of(conditions.values())).withColumn(
        label_col, explode(labels)
    )
    return labelled.where(isnotnull(label_col))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing ``order_cols`` in order with nulls lowest.

    Uses an aggregation instead of a ranking window, so hot keys are reduced before the shuffle.
    """
    max_rows = df.groupBy(*keys).agg(F.max(struct(*order_cols)).alias("best"))
    return max_rows.select(*keys, "best.*")


def collect_distinct_days(df: DataFrame, column: Column | str) -> list[date]:
    """Collect the distinct calendar days in a column, in ascending order."""
    days = df.select(day_of(column).alias("day")).dropna().distinct()
    return sorted(row.day for row in days.collect())
