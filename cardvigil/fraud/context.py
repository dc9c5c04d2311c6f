"""Point-in-time context for transactions, without dropping or duplicating any rows.

Overlapping versions are resolved on the smaller dimension side, into one timeline per card and one
per terminal. Transactions then need two left joins and no ranking afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, least

from cardvigil.fraud.enrichment import read_valid_periods
from cardvigil.fraud.rules import build_document_rules
from cardvigil.fraud.scope import Scope
from cardvigil.functions.measures import sum_successful_amounts
from cardvigil.model import ACCOUNTS, BLACKLIST, CARDS, CLIENTS, TERMINALS
from cardvigil.operators.frames import explode_labels
from cardvigil.operators.periods import EFFECTIVE_FROM, EFFECTIVE_TO, ValidityPeriods
from cardvigil.operators.skew import HotGroups, find_hot_groups, lookup_join
from cardvigil.session import run_concurrently
from cardvigil.sources.export import DataStore


def _make_version_selector(*columns: str) -> Callable[[DataFrame], DataFrame]:
    return lambda versions: versions.select(*columns, EFFECTIVE_FROM, EFFECTIVE_TO)


def with_listed_dt(df: DataFrame, stored: DataStore) -> DataFrame:
    """Add ``listed_dt``, the passport's earliest blacklist date, or null if it has none."""
    blacklist = stored.read(BLACKLIST).dropna()
    earliest_entries = blacklist.groupBy("passport_num").agg(
        F.min("entry_dt").alias("listed_dt")
    )
    return lookup_join(df, earliest_entries, ["passport_num"])


def _read_bank_periods(stored: DataStore) -> list[ValidityPeriods]:
    projections = {
        CARDS: _make_version_selector("card_num", "account"),
        ACCOUNTS: _make_version_selector("account", "valid_to", "client_id"),
        CLIENTS: _make_version_selector(
            "client_id", "passport_num", "passport_valid_to"
        ),
    }
    return read_valid_periods(stored, projections)


def holder_timeline(stored: DataStore) -> ValidityPeriods:
    """Build each card's timeline of account, client and document expiry dates.

    An unmatched account or client leaves nulls.
    """
    return _holders(stored, *_read_bank_periods(stored))


def _get_holders_in_scope(
    transactions: DataFrame, stored: DataStore
) -> tuple[ValidityPeriods, Scope]:
    """Return the holder timeline for the transactions' cards and time range, and their scope."""
    tasks = [partial(Scope.of, transactions), partial(_read_bank_periods, stored)]
    scope, periods = run_concurrently(stored.spark, tasks)
    cards, *others = (history.transform(scope.meanwhile) for history in periods)
    return _holders(stored, cards.transform(scope.used_cards), *others), scope


def _holders(
    stored: DataStore,
    cards: ValidityPeriods,
    accounts: ValidityPeriods,
    clients: ValidityPeriods,
) -> ValidityPeriods:
    return (
        cards.timeline()
        .follow(accounts.timeline(with_gaps=True), keep_unlinked=True)
        .follow(clients.timeline(with_gaps=True), keep_unlinked=True)
        .transform(lambda df: with_listed_dt(df, stored))
        .pinned()
    )


def city_timeline(stored: DataStore) -> ValidityPeriods:
    """Build the timeline of each terminal's city."""
    (terminals,) = read_valid_periods(
        stored, {TERMINALS: _make_version_selector("terminal", "terminal_city")}
    )
    return terminals.timeline().pinned()


def join_timeline_as_of(
    transactions: DataFrame, timeline: ValidityPeriods, how: str = "left"
) -> DataFrame:
    """Join transactions to a timeline as of ``trans_date``, salting hot join keys."""
    hot_keys = find_hot_groups(transactions, [timeline.key])
    return timeline.attach(transactions, "trans_date", how, hot=hot_keys)


def with_context(transactions: DataFrame, stored: DataStore) -> DataFrame:
    """Add account, client, passport, expiry dates and city, keeping one row per transaction."""
    tasks = [
        partial(city_timeline, stored),
        partial(_get_holders_in_scope, transactions, stored),
    ]
    cities, (holders, scope) = run_concurrently(stored.spark, tasks)
    with_city = cities.attach(
        transactions, "trans_date", "left", hot=scope.hot_terminals
    )
    return holders.attach(with_city, "trans_date", "left", hot=scope.hot_cards)


def find_document_violations(
    transactions: DataFrame, holders: ValidityPeriods, hot_cards: HotGroups | None
) -> DataFrame:
    """Return one row per transaction and violated document rule (``reason``), for known clients."""
    at_risk_holders = holders.transform(
        lambda df: df.where(isnotnull("client_id") & _has_invalid_documents())
    )
    joined = at_risk_holders.attach(transactions, "trans_date", hot=hot_cards)
    return explode_labels(joined, "reason", build_document_rules("listed_dt"))


def _has_invalid_documents() -> Column:
    """Check whether a document expires or is blacklisted before the period ends.

    This excludes most periods, so filtering on it shrinks the join.
    """
    return least("valid_to", "listed_dt", "passport_valid_to") < col(EFFECTIVE_TO)


def aggregate_document_exposure(
    transactions: DataFrame, stored: DataStore
) -> DataFrame:
    """Aggregate the transactions that violate a document rule by client and reason."""
    holders, scope = _get_holders_in_scope(transactions, stored)
    violations = find_document_violations(transactions, holders, scope.hot_cards)
    return violations.groupBy("client_id", "reason").agg(
        count("*").alias("operations"),
        count_distinct("card_num").alias("cards"),
        sum_successful_amounts().alias("success_amt"),
        F.min("trans_date").alias("first_dt"),
        F.max("trans_date").alias("last_dt"),
    )
