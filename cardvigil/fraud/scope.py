"""Profile transactions in a single pass to find their cards, time range and hot keys."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    rand,
    struct,
    when,
)

from cardvigil.functions.times import MIN_TIMESTAMP, moment
from cardvigil.operators.periods import EFFECTIVE_FROM, EFFECTIVE_TO
from cardvigil.operators.skew import (
    HotGroups,
    hot_groups_in,
    lookup_join,
    sample_fraction,
)
from cardvigil.session import run_concurrently
from cardvigil.storage.scratch import pin

JOIN_COLUMNS = ["trans_date", "card_num", "terminal"]


@dataclass(frozen=True)
class Scope:
    """Transaction statistics used to prune dimensions and handle skew.

    ``cards`` holds each card's ``first_use``, ``last_use`` and row count (``rows``). ``first`` and
    ``last`` bound the overall time range, and ``size`` is the total row count. ``floods`` holds the
    hot groups of rows with the same timestamp, card and terminal.
    """

    cards: DataFrame
    size: int
    first: datetime
    last: datetime
    floods: HotGroups | None
    hot_cards: HotGroups | None
    hot_terminals: HotGroups | None

    @classmethod
    def of(cls, transactions: DataFrame) -> Scope:
        """Compute exact per-card statistics and sample for hot keys in the same aggregation."""
        spark = transactions.sparkSession
        sampled_row_keys = array(lit(None), struct("trans_date", "terminal"))
        grouping_keys = when(rand(0) < sample_fraction(spark), sampled_row_keys)
        stats = (
            transactions.select(
                "card_num", "trans_date", explode_outer(grouping_keys).alias("drawn")
            )
            .groupBy("card_num", "drawn")
            .agg(
                count("*").alias("rows"),
                F.min("trans_date").alias("first_use"),
                F.max("trans_date").alias("last_use"),
            )
        )
        stats = pin(stats, "census")
        card_stats = stats.where(isnull("drawn")).drop("drawn")
        sample_stats = stats.where(isnotnull("drawn"))
        sample = sample_stats.selectExpr(
            "card_num", "drawn.*", "explode(sequence(1, rows)) AS repeat"
        )
        tasks = [
            card_stats.agg(F.sum("rows"), F.min("first_use"), F.max("last_use")).first,
            partial(hot_groups_in, sample, [JOIN_COLUMNS, ["card_num"], ["terminal"]]),
        ]
        (row_count, *time_range), hot_groups = run_concurrently(spark, tasks)
        return cls(
            card_stats,
            row_count or 0,
            *[ts or MIN_TIMESTAMP for ts in time_range],
            *hot_groups,
        )

    def used_cards(self, versions: DataFrame) -> DataFrame:
        return lookup_join(
            versions, self.cards.select("card_num"), ["card_num"], "semi"
        )

    def while_used(self, periods: DataFrame) -> DataFrame:
        """Clip each card's periods to the range between its first and last use."""
        overlap_condition = (
            f"{EFFECTIVE_FROM} <= last_use AND first_use <= {EFFECTIVE_TO}"
        )
        overlapping = lookup_join(
            periods, self.cards, ["card_num"], "inner", condition=overlap_condition
        )
        clipped_bounds = {
            EFFECTIVE_FROM: greatest(EFFECTIVE_FROM, "first_use"),
            EFFECTIVE_TO: least(EFFECTIVE_TO, "last_use"),
        }
        return overlapping.withColumns(clipped_bounds).drop(
            "rows", "first_use", "last_use"
        )

    def meanwhile(self, periods: DataFrame) -> DataFrame:
        """Keep the periods that overlap the transactions' overall time range."""
        return periods.where(
            (col(EFFECTIVE_FROM) <= moment(self.last))
            & (col(EFFECTIVE_TO) >= moment(self.first))
        )
