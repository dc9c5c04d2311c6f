"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

MAX_GROUP_ROWS_SETTING = "spark.cardvigil.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Expected number of sampled rows for a group at the size limit.
SAMPLES_PER_HOT_GROUP = 100
# Only the largest groups are split. Any other group holds at most 1/20,000 of the rows.
MAX_HOT_GROUPS = 20_000
# Splits are hash-partitioned across tasks, so several per core are needed to balance the load.
SPLITS_PER_CORE = 16
MAX_SPLITS = 50_000
MAX_SALTS = 1_000


@dataclass(frozen=True)
class HotGroups:
    """A predicate matching rows in oversized groups, a sample of those rows, and the split count.

    ``size`` is the estimated total number of rows in these groups.
    """

    member: Column
    sample: DataFrame
    pieces: int
    size: int


def max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def sample_fraction(spark: SparkSession, max_rows: int | None = None) -> float:
    return min(1.0, SAMPLES_PER_HOT_GROUP / (max_rows or max_group_rows(spark)))


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> HotGroups | None:
    """Estimate from a sample of the key columns which groups exceed the size limit.

    The estimate only selects between equivalent plans, so sampling error never changes a result.
    """
    return hot_groups_by(rows, [keys], max_rows)[0]


def hot_groups_by(
    rows: DataFrame, key_sets: Sequence[Sequence[str]], max_rows: int | None = None
) -> list[HotGroups | None]:
    """Find the hot groups for each set of grouping keys in a single scan."""
    sample = rows.sample(fraction=sample_fraction(rows.sparkSession, max_rows), seed=0)
    return hot_groups_in(sample, key_sets, max_rows)


def hot_groups_in(
    sample: DataFrame, key_sets: Sequence[Sequence[str]], max_rows: int | None = None
) -> list[HotGroups | None]:
    """Find the hot groups for each key set in an existing sample drawn at ``sample_fraction``."""
    spark = sample.sparkSession
    threshold = (max_rows or max_group_rows(spark)) * sample_fraction(spark, max_rows)
    hash_exprs = [f"xxhash64({', '.join(keys)})" for keys in key_sets]
    largest_groups = (
        sample.selectExpr(
            f"posexplode(array({', '.join(hash_exprs)})) AS (way, fingerprint)"
        )
        .groupBy("way", "fingerprint")
        .count()
        .where(f"count > {threshold}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_GROUPS * len(key_sets))
        .collect()
    )

    def build_hot_groups(key_set_index: int) -> HotGroups | None:
        if not (groups := [row for row in largest_groups if row.way == key_set_index]):
            return None
        hash_literals = ", ".join(f"{group.fingerprint}L" for group in groups)
        is_hot = expr(f"{hash_exprs[key_set_index]} IN ({hash_literals})")
        sampled = sum(group["count"] for group in groups)
        target = max(
            sampled / threshold, SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        num_splits = max(int(min(target, sampled / 2, MAX_SPLITS)), 2)
        estimated_rows = round(sampled / sample_fraction(spark, max_rows))
        return HotGroups(is_hot, sample.where(is_hot), num_splits, estimated_rows)

    return list(map(build_hot_groups, range(len(key_sets))))


def fanout_join(
    rows: DataFrame, right: DataFrame, key: str, how: str, hot: HotGroups | None
) -> DataFrame:
    """Join on a key whose ``hot`` values match a very large number of rows in ``right``.

    Spark sizes tasks by their input, so a small input with a huge output would run in one task.
    Rows with hot keys are salted and repartitioned across a fixed number of tasks to avoid this.
    """
    if not hot:
        return rows.join(right, key, how)
    num_salts = min(hot.pieces, MAX_SALTS)
    row_salt = when(hot.member, pmod(F.hash(*rows.columns), lit(num_salts))).otherwise(
        0
    )
    all_salts = explode(sequence(lit(0), when(hot.member, num_salts - 1).otherwise(0)))
    num_partitions = max(
        num_salts, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salted_left = rows.withColumn("_salt", row_salt).repartition(
        num_partitions, key, "_salt"
    )
    salted_right = right.withColumn("_salt", all_salts).hint("merge")
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: HotGroups | None,
    *,
    condition: str = "true",
    equals: str = "=",
) -> DataFrame:
    """Join on shared key columns and an additional SQL ``condition``, salting the hot keys.

    Rows with hot keys are salted by source partition ID, which splits even identical rows. The
    corresponding rows in ``right`` are replicated for every salt.
    """
    if hot:
        num_salts = min(hot.pieces, MAX_SALTS)
        row_salt = when(hot.member, spark_partition_id() % num_salts).otherwise(0)
        max_salt = when(hot.member, num_salts - 1).otherwise(0)
        rows = rows.withColumn("_salt", row_salt)
        right = right.withColumn("_salt", explode(sequence(lit(0), max_salt)))
        keys = [*keys, "_salt"]
    aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [f"{key} {equals} {alias}" for key, alias in aliases.items()]
    on = expr(" AND ".join([*key_conditions, condition]))
    return rows.join(right.withColumnsRenamed(aliases), on, how).drop(
        *aliases.values(), "_salt"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotGroups | None = None,
    *,
    condition: str = "true",
) -> DataFrame:
    """Join rows to a lookup table. Hot keys not in ``hot`` are left to adaptive query execution.

    AQE splits a skewed join only if both sides read directly from a shuffle and no downstream
    operator relies on the join's partitioning. A lookup table just grouped by the same keys breaks
    the first condition, and grouping the result by them breaks the second. Null-safe equality
    joins on derived expressions, which restores both.

    Null keys therefore match each other; filter them out of ``lookup`` if they must not.
    """
    return salted_join(rows, lookup, keys, how, hot, condition=condition, equals="<=>")
