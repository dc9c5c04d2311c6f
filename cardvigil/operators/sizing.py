"""Shuffle partition sizing that bounds the rows per task, regardless of input size.

Spark sizes tasks by compressed bytes. That can give one task millions of narrow rows, which use
many times more memory once they are joined, sorted or hashed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cardvigil.operators.frames import union_by_name
from cardvigil.operators.skew import find_hot_groups

MAX_TASK_ROWS_SETTING = "spark.cardvigil.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 250_000


def max_task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_TASK_ROWS_SETTING, str(DEFAULT_MAX_TASK_ROWS)))


def repartition_by_size(df: DataFrame, estimated_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, sizing large inputs by row count to a multiple of the core count."""
    spark = df.sparkSession
    max_rows = max_task_rows(spark)
    num_cores = spark.sparkContext.defaultParallelism
    if estimated_rows <= max_rows:
        return df.repartition(*keys)
    return df.repartition(
        num_cores * math.ceil(estimated_rows / max_rows / num_cores), *keys
    )


def aggregate_high_cardinality(
    df: DataFrame, estimated_rows: int, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate by ``keys`` when there are nearly as many groups as rows.

    Map-side partial aggregation would buffer a task's entire input and barely reduce the shuffle.
    Only hot groups, which are few and do shrink, are partially aggregated first.
    """
    if estimated_rows <= max_task_rows(df.sparkSession):
        subsets = [df]
    elif hot := find_hot_groups(df, keys):
        subsets = [
            repartition_by_size(df.where(~hot.member), estimated_rows, *keys),
            df.where(hot.member),
        ]
    else:
        subsets = [repartition_by_size(df, estimated_rows, *keys)]
    return union_by_name(subset.groupBy(*keys).agg(*measures) for subset in subsets)
