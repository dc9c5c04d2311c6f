"""Skew-resistant window functions over time-ordered groups.

A window sends a whole group to one task, which stalls a job when a single card has a third of all
rows. Here, regular groups use a plain window, while hot groups are split into consecutive time
slices. Each slice is windowed independently, and only its boundary rows or partial aggregates are
combined across slices. Both paths give the same results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    spark_partition_id,
    struct,
)

from cardvigil.functions.times import as_column, seconds_since_year_one
from cardvigil.operators.frames import union_by_name
from cardvigil.operators.sizing import repartition_by_size
from cardvigil.operators.skew import HotGroups, find_hot_groups
from cardvigil.storage.scratch import pin

# Helper columns for sliced rows: slice ID, partition key (slice ID and group keys), and row number.
SLICE = "_slice"
PART = "_part"
POSITION = "_position"

# Slicing by time alone is too coarse if more than this many split points fall in one second.
MAX_CUTS_PER_SECOND = 2


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over two row ranges can be merged."""

    column: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(column: Column | str) -> RunningAggregate:
    return RunningAggregate(
        as_column(column), F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def running_max(column: Column | str) -> RunningAggregate:
    return RunningAggregate(as_column(column), F.max, greatest)


def running_min(column: Column | str) -> RunningAggregate:
    return RunningAggregate(as_column(column), F.min, least)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``keys`` and ordered by ``order``, ascending with nulls first.

    The first order column must be a non-null timestamp. Operations can be chained and share a
    shuffle; ``rows()`` returns the resulting DataFrame.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None
    sliced_size: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        *,
        distinct: bool = False,
    ) -> Sequences:
        """Detect hot groups and build sequences. ``df`` should be cheap to read more than once."""
        return cls.split(
            df, keys, order_cols, find_hot_groups(df, keys), distinct=distinct
        )

    @classmethod
    def split(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        hot: HotGroups | None,
        *,
        distinct: bool = False,
        size: int = 0,
        expand: Callable[[DataFrame, HotGroups | None], DataFrame] = lambda df, hot: df,
    ) -> Sequences:
        """Build sequences using hot groups already detected on some or all of ``keys``.

        ``distinct`` removes duplicate rows. ``expand`` transforms the regular and hot rows
        separately before sequencing, so that it can use the best join strategy for each.
        ``size`` is the estimated row count, if known, and is used to size the partitions.
        """
        regular = expand(df.where(~hot.member) if hot else df, None)
        regular = (
            repartition_by_size(regular, size, *keys) if size or distinct else regular
        )
        regular = regular.distinct() if distinct else regular
        if not hot:
            return cls(keys, order_cols, regular)

        hot_rows = expand(df.where(hot.member), hot)
        split_counts = Counter(_time_quantiles(hot.sample, order_cols[0], hot.pieces))
        if 0 < max(split_counts.values(), default=0) <= MAX_CUTS_PER_SECOND:
            sliced = _slice_by_time(hot_rows, order_cols[0], sorted(split_counts))
        else:
            hot_rows = hot_rows.distinct() if distinct else hot_rows
            sliced = _slice_by_rank(hot_rows, [*keys, *order_cols], hot.pieces)
        sliced = repartition_by_size(
            sliced.withColumn(PART, struct(SLICE, *keys)), hot.size, PART
        )
        return cls(
            keys,
            order_cols,
            regular,
            sliced.distinct() if distinct else sliced,
            hot.size,
        )

    def shift(self, **shifts: tuple[Column | str, int]) -> Sequences:
        """Add a lead column for each ``name=(column, offset)``, or a lag for a negative offset."""

        def build_leads(window: WindowSpec) -> dict[str, Column]:
            return {name: lead(*spec).over(window) for name, spec in shifts.items()}

        regular = self.whole.withColumns(
            build_leads(_window(self.keys, self._order_of(self.whole)))
        )
        if self.sliced is None:
            return replace(self, whole=regular)

        slice_window = _window([PART], self._order_of(self.sliced))
        max_offset = max(abs(offset) for _, offset in shifts.values())

        def is_near_boundary(distance: int) -> Column:
            is_near_start = row_number().over(slice_window) <= distance
            return is_near_start | lead(SLICE, distance).over(slice_window).isNull()

        # An _edge row may need a value from another slice. All rows it can need are _margin rows.
        boundary_flags = {
            "_edge": is_near_boundary(max_offset),
            "_margin": is_near_boundary(2 * max_offset),
        }
        windowed = self.sliced.withColumns(
            build_leads(slice_window) | boundary_flags | self._positions(self.sliced)
        )
        cross_slice_window = _window(self._group_of_part(), [SLICE, POSITION])
        boundary_rows = windowed.where("_margin").withColumns(
            build_leads(cross_slice_window)
        )
        sliced = windowed.where("NOT _edge").unionByName(boundary_rows.where("_edge"))
        return replace(self, whole=regular, sliced=sliced.drop(*boundary_flags))

    def running(
        self,
        *,
        backward: bool = False,
        inclusive: bool = True,
        **aggregates: RunningAggregate,
    ) -> Sequences:
        """Add running aggregates, accumulating from the end of the group if ``backward``.

        The window includes the current row if ``inclusive``.
        """

        def build_running_window(
            keys: Sequence[str], order_cols: Sequence[str], include_current: bool
        ) -> WindowSpec:
            frame_end = Window.currentRow if include_current else -1
            return _window(keys, order_cols, backward).rowsBetween(
                Window.unboundedPreceding, frame_end
            )

        regular = self.whole.withColumns(
            self._positions(self.whole) if backward else {}
        )
        group_window = build_running_window(
            self.keys, self._order_of(regular), inclusive
        )
        regular = regular.withColumns(
            {
                name: agg.aggregate(agg.column).over(group_window)
                for name, agg in aggregates.items()
            }
        )
        if self.sliced is None:
            return replace(self, whole=regular)

        # The rows are read twice, so materialise them to avoid recomputing earlier steps.
        sliced = (
            pin(self.sliced, "hot-rows")
            if POSITION in self.sliced.columns
            else self.sliced
        )
        prefix_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
        prefix_window = build_running_window(
            self._group_of_part(), [f"{PART}.{SLICE}"], False
        )
        prefix_totals = (
            sliced.groupBy(PART)
            .agg(
                *[
                    agg.aggregate(agg.column).alias(name)
                    for name, agg in prefix_aggs.items()
                ]
            )
            .withColumns(
                {
                    name: agg.aggregate(col(name)).over(prefix_window)
                    for name, agg in prefix_aggs.items()
                }
            )
        )
        slice_window = build_running_window([PART], self._order_of(sliced), inclusive)
        merged_cols = {
            name: agg.merge(
                col(f"_carried_{name}"), agg.aggregate(agg.column).over(slice_window)
            )
            for name, agg in aggregates.items()
        }
        if sliced is not self.sliced:
            sliced = repartition_by_size(sliced, self.sliced_size, PART)
        # A shuffle hash join avoids a sort, and each task hashes only the totals of its own slices.
        sliced = sliced.join(prefix_totals.hint("shuffle_hash"), PART)
        sliced = sliced.withColumns(merged_cols | self._positions(sliced)).drop(
            *prefix_aggs
        )
        return replace(self, whole=regular, sliced=sliced)

    def with_places(self, output_col: str) -> Sequences:
        """Add a sort key for each group's current order. Cheaper than a group-wide row number."""

        def add_sort_key(df: DataFrame) -> DataFrame:
            slice_id = col(SLICE) if SLICE in df.columns else lit(0)
            sort_key = shiftleft(slice_id.cast("long"), 32) + col(POSITION)
            return df.withColumns(self._positions(df)).withColumn(output_col, sort_key)

        return self.transform(add_sort_key)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Sequences:
        """Apply a row-wise transformation that filters rows or adds columns between steps."""
        sliced = None if self.sliced is None else func(self.sliced)
        return replace(self, whole=func(self.whole), sliced=sliced)

    def where(self, condition: Column) -> Sequences:
        return self.transform(lambda df: df.where(condition))

    def rows(self) -> DataFrame:
        dfs = [df for df in (self.whole, self.sliced) if df is not None]
        return union_by_name(df.drop(SLICE, PART, POSITION) for df in dfs)

    def _group_of_part(self) -> list[str]:
        return [f"{PART}.{key}" for key in self.keys]

    def _order_of(self, df: DataFrame) -> Sequence[str]:
        return [POSITION] if POSITION in df.columns else self.order

    def _positions(self, df: DataFrame) -> dict[str, Column]:
        """Return the row number column, if missing, so that ties keep their order when re-sorted."""
        if POSITION in df.columns:
            return {}
        keys = [PART] if PART in df.columns else self.keys
        return {POSITION: row_number().over(_window(keys, self.order))}


def _window(
    keys: Sequence[str], order_cols: Sequence[str], backward: bool = False
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *(map(desc, order_cols) if backward else order_cols)
    )


def _time_quantiles(sample: DataFrame, time_col: str, num_slices: int) -> list[float]:
    seconds = sample.select(seconds_since_year_one(time_col).alias("second"))
    return seconds.approxQuantile(
        "second", [n / num_slices for n in range(1, num_slices)], 0.1 / num_slices
    )


def _slice_by_time(
    df: DataFrame, time_col: str, split_points: Sequence[float]
) -> DataFrame:
    bucketizer = Bucketizer(
        splits=[-math.inf, *split_points, math.inf], inputCol="_second", outputCol=SLICE
    )
    sliced = bucketizer.transform(
        df.withColumn("_second", seconds_since_year_one(time_col))
    )
    return sliced.withColumn(SLICE, col(SLICE).cast("int")).drop("_second")


def _slice_by_rank(
    df: DataFrame, order_cols: Sequence[str], num_slices: int
) -> DataFrame:
    """Range-partition rows with many tied timestamps, at the cost of sorting and writing them.

    A unique ID lets even identical rows fall into different slices. It is generated from a
    materialised table, so a retried task assigns the same IDs. The slices are materialised too,
    because every query resamples the range bounds.
    """
    partitioned = (
        pin(df, "hot-rows")
        .withColumn("_serial", monotonically_increasing_id())
        .repartitionByRange(num_slices, *order_cols, "_serial")
    )
    return pin(
        partitioned.withColumn(SLICE, spark_partition_id()).drop("_serial"),
        "hot-slices",
    )
