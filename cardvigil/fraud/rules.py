"""The five fraud rules, as predicates on enriched rows.

Comparisons are strict, have one-second precision and are never true on null. A document that
expires at midnight is therefore invalid from 00:00:01 that day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from cardvigil.functions.measures import all_of, succeeded
from cardvigil.functions.times import HOUR, MINUTE, seconds_between
from cardvigil.model import REJECT

# The values of event_type in the fraud mart.
EXPIRED_CONTRACT = "expired_contract"
BLOCKED_PASSPORT = "blocked_passport"
EXPIRED_PASSPORT = "expired_passport"
DIFFERENT_CITIES = "transactions from different cities"
AMOUNT_GUESSING = "trying to guess the balance"

CITY_WINDOW_SECONDS = HOUR
GUESS_WINDOW_SECONDS = 20 * MINUTE
# The daily guessing rule measures elapsed time from this many rows before the success.
LOOKBACK_ROWS = 3


@dataclass(frozen=True)
class Thresholds:
    """Configurable thresholds for the two card rules.

    The guessing rule measures the time span of the last four operations. The ``guess_rejects``
    operations before the success must be rejects: two by default, or all three for the strict rule.
    """

    city_seconds: int = CITY_WINDOW_SECONDS
    guess_seconds: int = GUESS_WINDOW_SECONDS
    guess_rejects: int = 2

    def __post_init__(self):
        if not 1 <= self.guess_rejects <= LOOKBACK_ROWS:
            raise ValueError(f"guess_rejects must be between 1 and {LOOKBACK_ROWS}")


def get_document_expiry_columns(
    blacklist_date_column: str = "entry_dt",
) -> dict[str, str]:
    """Map each document rule to the column holding the time after which operations violate it."""
    return {
        EXPIRED_CONTRACT: "valid_to",
        BLOCKED_PASSPORT: blacklist_date_column,
        EXPIRED_PASSPORT: "passport_valid_to",
    }


def build_document_rules(blacklist_date_column: str = "entry_dt") -> dict[str, Column]:
    expiry_columns = get_document_expiry_columns(blacklist_date_column)
    return {
        label: col("trans_date") > col(column)
        for label, column in expiry_columns.items()
    }


def build_card_rules(thresholds: Thresholds = Thresholds()) -> dict[str, Column]:
    return {
        DIFFERENT_CITIES: next_in_other_city(thresholds.city_seconds),
        AMOUNT_GUESSING: matches_guessing_pattern(thresholds.guess_rejects)
        & began_within(thresholds.guess_seconds, LOOKBACK_ROWS),
    }


def next_in_other_city(window_seconds: int = CITY_WINDOW_SECONDS) -> Column:
    """Check whether the card is next used in another city less than ``window_seconds`` later."""
    within_window = seconds_between("trans_date", "next_dt") < window_seconds
    return within_window & (col("next_city") != col("terminal_city"))


def build_lag_specs(max_lag: int) -> dict[str, tuple[str, int]]:
    """Build lag specs for the time, amount and result of previous rows, such as ``amt_back1``."""
    columns = {"date": "trans_date", "amt": "amt", "result": "oper_result"}
    return {
        f"{prefix}_back{lag}": (column, -lag)
        for prefix, column in columns.items()
        for lag in range(1, max_lag + 1)
    }


def matches_guessing_pattern(rejects: int) -> Column:
    """Match a success directly after ``rejects`` rejected attempts, with decreasing amounts."""
    amount_columns = ["amt", *[f"amt_back{lag}" for lag in range(1, rejects + 1)]]
    conditions = [
        (col(f"result_back{lag}") == REJECT)
        & (col(amount_columns[lag]) > col(amount_columns[lag - 1]))
        for lag in range(1, rejects + 1)
    ]
    return all_of([succeeded(), *conditions])


def began_within(window_seconds: int, lag: int) -> Column:
    return seconds_between(f"date_back{lag}", "trans_date") < window_seconds
