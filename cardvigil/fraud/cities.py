"""One card in two cities at nearly the same time, over all days and across midnight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, least, when

from cardvigil.fraud.context import join_timeline_as_of
from cardvigil.fraud.rules import CITY_WINDOW_SECONDS, next_in_other_city
from cardvigil.functions.times import seconds_between
from cardvigil.operators.periods import ValidityPeriods
from cardvigil.operators.sequences import Sequences, running_max, running_min
from cardvigil.operators.skew import find_hot_groups

CARD_LOCATION_COLUMNS = ["card_num", "trans_date", "terminal_city"]


def get_card_locations(transactions: DataFrame, cities: ValidityPeriods) -> DataFrame:
    """Return (card, timestamp, city) events, dropping rows with nulls but keeping duplicates."""
    return (
        join_timeline_as_of(transactions, cities, how="inner")
        .select(*CARD_LOCATION_COLUMNS)
        .dropna()
    )


def _build_location_sequences(locations: DataFrame, sizing_df: DataFrame) -> Sequences:
    hot_groups = find_hot_groups(sizing_df.where(isnotnull("card_num")), ["card_num"])
    row_count = sizing_df.count()
    sequences = Sequences.split(
        locations,
        CARD_LOCATION_COLUMNS[:1],
        CARD_LOCATION_COLUMNS[1:],
        hot_groups,
        distinct=True,
        size=row_count,
    )
    return sequences.shift(
        last_dt=("trans_date", -1),
        last_city=("terminal_city", -1),
        next_dt=("trans_date", 1),
        next_city=("terminal_city", 1),
    )


def find_city_changes(
    locations: DataFrame, window_seconds: int = CITY_WINDOW_SECONDS
) -> DataFrame:
    """Find events where the card's next event is in another city less than ``window_seconds`` later."""
    city_changes = (
        _build_location_sequences(locations, locations)
        .rows()
        .where(next_in_other_city(window_seconds))
    )
    return city_changes.select(*CARD_LOCATION_COLUMNS, "next_dt", "next_city")


def find_multi_city_usage(
    transactions: DataFrame,
    cities: ValidityPeriods,
    window_seconds: int = CITY_WINDOW_SECONDS,
) -> DataFrame:
    """Find events less than ``window_seconds`` from the card's use in another city, with the smallest gap.

    The nearest event in another city directly precedes or follows the current run of same-city
    events. Both timestamps are filled across the run, so each event needs at most two comparisons.
    """
    city = col("terminal_city")
    previous_other_city_dt = when(col("last_city") != city, col("last_dt"))
    next_other_city_dt = when(col("next_city") != city, col("next_dt"))

    def min_gap_seconds(before_column: str, after_column: str) -> Column:
        return least(
            seconds_between(before_column, "trans_date"),
            seconds_between("trans_date", after_column),
        )

    return (
        _build_location_sequences(
            get_card_locations(transactions, cities), transactions
        )
        # Filter early: most events have no other event within the window and cannot affect the result.
        .where(min_gap_seconds("last_dt", "next_dt") < window_seconds)
        .running(elsewhere_before=running_max(previous_other_city_dt))
        .running(backward=True, elsewhere_after=running_min(next_other_city_dt))
        .rows()
        .select(
            *CARD_LOCATION_COLUMNS,
            min_gap_seconds("elsewhere_before", "elsewhere_after").alias(
                "nearest_gap_s"
            ),
        )
        .where(col("nearest_gap_s") < window_seconds)
    )
