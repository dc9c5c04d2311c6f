"""Temporal joins: point-in-time joins of events to versions, and overlap joins between versions.

Most keys have few versions, and a join on the key with a range condition is the best plan for them.
For a *crowded* key, one with very many versions, that would compare every event with every version.
Its periods are instead decomposed into aligned blocks of 1, 16, 256, ... seconds. A timestamp falls
in one block of each size, so an equi-join on blocks finds exactly the periods that contain it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from cardvigil.functions.measures import null_as_false
from cardvigil.functions.times import (
    MIN_TIMESTAMP,
    MAX_TIMESTAMP,
    moment,
    plus_seconds,
    seconds_since_year_one,
    seconds_between,
)
from cardvigil.operators.sequences import Sequences, running_max
from cardvigil.operators.skew import HotGroups, lookup_join, salted_join
from cardvigil.storage.scratch import pin

EFFECTIVE_FROM = "effective_from"
EFFECTIVE_TO = "effective_to"

MAX_VERSIONS_SETTING = "spark.cardvigil.maxKeyVersions"
DEFAULT_MAX_VERSIONS = 64

# Ten block sizes, four bits apart, cover spans from one second to over 10,000 years.
BLOCK_BITS = 4
BLOCK_SHIFTS = range(0, 10 * BLOCK_BITS, BLOCK_BITS)
BLOCK_COLUMNS = ["_shift", "_block"]


def max_key_versions(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_VERSIONS_SETTING, str(DEFAULT_MAX_VERSIONS)))


@dataclass(frozen=True)
class ValidityPeriods:
    """Rows that are valid for a ``key`` from ``effective_from`` to ``effective_to``, inclusive.

    ``crowded`` holds the keys with more than ``max_key_versions`` versions, or is None if no key
    exceeds that limit.
    """

    rows: DataFrame
    key: str
    crowded: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> ValidityPeriods:
        """Drop null keys and invalid periods, then detect crowded keys by counting versions."""
        df = df.where(col(key).isNotNull() & (col(EFFECTIVE_FROM) <= col(EFFECTIVE_TO)))
        max_versions = max_key_versions(df.sparkSession)
        crowded_keys = (
            df.groupBy(key).count().where(col("count") > max_versions).select(key)
        )
        return cls(
            df,
            key,
            None if crowded_keys.isEmpty() else pin(crowded_keys, "crowded-keys"),
        )

    @property
    def values(self) -> list[str]:
        return [
            name
            for name in self.rows.columns
            if name not in (self.key, EFFECTIVE_FROM, EFFECTIVE_TO)
        ]

    def attach(
        self,
        events: DataFrame,
        time_col: str,
        how: str = "inner",
        *,
        hot: HotGroups | None = None,
    ) -> DataFrame:
        """Join events on the key column to every period that contains their ``time_col``.

        ``hot`` identifies the keys that are skewed in ``events``.
        """
        regular_inputs = self._not_crowded(events), self._not_crowded(self._renamed())
        range_condition = f"_from <= {time_col} AND {time_col} <= _to"
        joined = salted_join(
            *regular_inputs, [self.key], how, hot, condition=range_condition
        )
        if self.crowded is not None:
            crowded_events = self._only_crowded(events)
            event_times = crowded_events.select(self.key, time_col).distinct()
            periods = self._only_crowded(self._renamed())
            matches = _block_join(
                event_times, time_col, periods, col("_from"), col("_to"), self.key
            )
            joined = joined.unionByName(
                lookup_join(crowded_events, matches, [self.key, time_col], how)
            )
        return joined.drop("_from", "_to")

    def follow(
        self, other: ValidityPeriods, *, keep_unlinked: bool = False
    ) -> ValidityPeriods:
        """Join to ``other`` on its key and return the intersections of overlapping periods.

        ``keep_unlinked`` keeps rows whose foreign key is missing from ``other``. The join is then
        lossless if ``other`` is a timeline built with ``with_gaps``.
        """
        how = "left" if keep_unlinked else "inner"
        regular_inputs = other._not_crowded(self.rows), other._not_crowded(
            other._renamed()
        )
        pairs = lookup_join(
            *regular_inputs,
            [other.key],
            how,
            condition=f"{EFFECTIVE_FROM} <= _to AND _from <= {EFFECTIVE_TO}",
        )
        if other.crowded is not None:
            # When two periods overlap, one contains the start of the other.
            left = other._only_crowded(self.rows)
            right = other._only_crowded(other._renamed())
            left_starts_in_right = _block_join(
                left, EFFECTIVE_FROM, right, col("_from"), col("_to"), other.key
            )
            right_starts_in_left = _block_join(
                right,
                "_from",
                left,
                plus_seconds(EFFECTIVE_FROM, 1),
                col(EFFECTIVE_TO),
                other.key,
            )
            pairs = pairs.unionByName(left_starts_in_right).unionByName(
                right_starts_in_left
            )
        overlap_bounds = {
            EFFECTIVE_FROM: greatest(EFFECTIVE_FROM, "_from"),
            EFFECTIVE_TO: least(EFFECTIVE_TO, "_to"),
        }
        overlaps = pairs.withColumns(overlap_bounds).drop("_from", "_to")
        if other.crowded is None:
            return replace(self, rows=overlaps)
        return ValidityPeriods.of(pin(overlaps, "periods"), self.key)

    def timeline(self, *, with_gaps: bool = False) -> ValidityPeriods:
        """Resolve overlaps so that each key has at most one valid period at any second.

        The latest start takes precedence, then the greatest values, with nulls lowest.
        ``with_gaps`` adds null-valued periods wherever a known key has no version.
        """
        version = struct(EFFECTIVE_FROM, *self.values, EFFECTIVE_TO)
        segments = self._ordinary_segments(version)
        if self.crowded is not None:
            segments = segments.unionByName(
                pin(self._crowded_segments(version), "segments")
            )
        if not with_gaps:
            segments = segments.where(col("winner").isNotNull())
        periods = segments.select(
            self.key,
            *[col("winner")[name].alias(name) for name in self.values],
            col("start").alias(EFFECTIVE_FROM),
            coalesce(plus_seconds("next_start", -1), moment(MAX_TIMESTAMP)).alias(
                EFFECTIVE_TO
            ),
        )
        return replace(self, rows=periods)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> ValidityPeriods:
        """Apply a row-wise transformation that filters the periods or adds value columns."""
        return replace(self, rows=func(self.rows))

    def pinned(self) -> ValidityPeriods:
        return replace(self, rows=pin(self.rows, "periods"))

    def _ordinary_segments(self, version: Column) -> DataFrame:
        """Split each regular key's timeline at version boundaries, using a small per-key array."""

        def build_segment(start: Column, index: Column) -> Column:
            valid_versions = F.filter(
                "versions", lambda v: start.between(v[EFFECTIVE_FROM], v[EFFECTIVE_TO])
            )
            return struct(
                start.alias("start"),
                get("starts", index + 1).alias("next_start"),
                array_max(valid_versions).alias("winner"),
            )

        boundaries = flatten(
            F.transform(
                "versions",
                lambda v: _period_boundaries(v[EFFECTIVE_FROM], v[EFFECTIVE_TO]),
            )
        )
        return (
            self._not_crowded(self.rows)
            .groupBy(self.key)
            .agg(collect_list(version).alias("versions"))
            .withColumn("starts", sort_array(array_distinct(boundaries)))
            .select(self.key, inline(F.transform("starts", build_segment)))
        )

    def _crowded_segments(self, version: Column) -> DataFrame:
        """Build timeline segments for crowded keys, keeping the top-ranked version per block."""
        periods = self._only_crowded(self.rows)
        boundaries = periods.select(
            self.key,
            explode(_period_boundaries(col(EFFECTIVE_FROM), col(EFFECTIVE_TO))).alias(
                "start"
            ),
        )
        segments = (
            Sequences.of(boundaries, [self.key], ["start"], distinct=True)
            .shift(next_start=("start", 1))
            .rows()
        )
        top_versions = (
            _explode_period_blocks(periods, col(EFFECTIVE_FROM), col(EFFECTIVE_TO))
            .groupBy(self.key, *BLOCK_COLUMNS)
            .agg(F.max(version).alias("winner"))
        )
        return (
            lookup_join(
                _explode_point_blocks(segments, "start"),
                top_versions,
                [self.key, *BLOCK_COLUMNS],
            )
            .groupBy(self.key, "start", "next_start")
            .agg(F.max("winner").alias("winner"))
        )

    def _renamed(self) -> DataFrame:
        return self.rows.withColumnsRenamed(
            {EFFECTIVE_FROM: "_from", EFFECTIVE_TO: "_to"}
        )

    def _not_crowded(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.crowded is None
            else lookup_join(df, self.crowded, [self.key], "anti")
        )

    def _only_crowded(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.crowded, [self.key], "semi")


def merge_periods(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *,
    max_gap: int,
    hot: HotGroups | None = None,
    size: int = 0,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Merge a key's periods that overlap, or start at most ``max_gap`` seconds after another ends.

    ``measures`` aggregate the rows that make up each merged period. ``size`` is the estimated row
    count, if known.
    """
    within_max_gap = null_as_false(seconds_between("_reached", start_col) <= max_gap)
    return (
        Sequences.split(df, keys, [start_col, end_col], hot, size=size)
        .running(inclusive=False, _reached=running_max(end_col))
        .running(_opened=running_max(when(~within_max_gap, col(start_col))))
        .rows()
        .groupBy(*keys, col("_opened").alias(start_col))
        .agg(F.max(end_col).alias(end_col), *measures)
    )


def _period_boundaries(start: Column, end: Column) -> Column:
    """Return the timestamps at which a period can change which version is valid."""
    return array(moment(MIN_TIMESTAMP), start, plus_seconds(end, 1))


def _block_join(
    points: DataFrame,
    time_col: str,
    periods: DataFrame,
    start: Column,
    end: Column,
    key: str,
) -> DataFrame:
    """Equi-join on key and block to match each point with exactly the periods that contain it."""
    return (
        _explode_point_blocks(points, time_col)
        .join(_explode_period_blocks(periods, start, end), [key, *BLOCK_COLUMNS])
        .drop(*BLOCK_COLUMNS)
    )


def _with_block_sizes(df: DataFrame) -> DataFrame:
    return df.withColumn("_shift", explode(lit(list(BLOCK_SHIFTS))))


def _explode_point_blocks(df: DataFrame, time_col: str) -> DataFrame:
    """Explode to one row per block size, with the index of the block containing ``time_col``."""
    exploded = _with_block_sizes(
        df.withColumn("_second", seconds_since_year_one(time_col))
    )
    return exploded.withColumn("_block", expr("shiftright(_second, _shift)")).drop(
        "_second"
    )


def _explode_period_blocks(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode to one row per block that lies inside the period while its parent block doesn't."""
    fanout = 1 << BLOCK_BITS
    with_bounds = df.withColumns(
        {"_first": seconds_since_year_one(start), "_last": seconds_since_year_one(end)}
    )
    # For each size, blocks _first to _last lie inside the period. Only those near either end can
    # have a parent block that extends beyond it.
    block_ranges = _with_block_sizes(with_bounds).withColumns(
        {
            "_first": expr("shiftright(_first - 1, _shift) + 1"),
            "_last": expr("shiftright(_last + 1, _shift) - 1"),
        }
    )
    first = col("_first")
    last = col("_last")
    block = col("_block")
    candidate_blocks = array_union(
        sequence(first, least(last, first + fanout)),
        sequence(greatest(first, last - fanout), last),
    )
    first_sibling = block - pmod(block, lit(fanout))
    return (
        block_ranges.where(first <= last)
        .withColumn("_block", explode(candidate_blocks))
        .where((first_sibling < first) | (first_sibling + fanout - 1 > last))
        .drop("_first", "_last")
    )
