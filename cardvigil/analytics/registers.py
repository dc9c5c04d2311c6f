"""Card ownership views: point-in-time snapshots, the current stop list and ownership history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from cardvigil.fraud.context import with_listed_dt
from cardvigil.fraud.enrichment import read_valid_periods
from cardvigil.fraud.rules import get_document_expiry_columns
from cardvigil.functions.measures import null_as_false
from cardvigil.functions.text import strip_padding
from cardvigil.functions.times import moment
from cardvigil.functions.versions import is_live, is_valid_at
from cardvigil.model import ACCOUNTS, CARDS, CLIENTS, Dimension
from cardvigil.operators.frames import max_row_per_key
from cardvigil.operators.periods import (
    EFFECTIVE_FROM,
    EFFECTIVE_TO,
    ValidityPeriods,
    merge_periods,
)
from cardvigil.operators.skew import find_hot_groups, lookup_join
from cardvigil.sources.export import DataStore


def build_card_snapshot(store: DataStore, as_of: datetime) -> DataFrame:
    """Build a point-in-time snapshot of all cards with their accounts and holders."""

    def read_snapshot(dimension: Dimension) -> DataFrame:
        valid_df = store.read(dimension).where(
            isnotnull(dimension.key) & is_valid_at(moment(as_of))
        )
        order_columns = [EFFECTIVE_FROM, *dimension.attributes]
        return max_row_per_key(valid_df, [dimension.key], order_columns).drop(
            EFFECTIVE_FROM
        )

    accounts = read_snapshot(ACCOUNTS).withColumnRenamed("client", "client_id")
    joined = lookup_join(
        lookup_join(read_snapshot(CARDS), accounts, ["account"]),
        read_snapshot(CLIENTS),
        ["client_id"],
    )
    return with_listed_dt(joined, store).select(
        *["card_num", "account", "valid_to", "client_id"],
        *["last_name", "passport_num", "passport_valid_to", "phone"],
        null_as_false(col("listed_dt") < moment(as_of)).alias("blocked"),
    )


def build_stop_list(
    store: DataStore, now: datetime, notice_period: timedelta = timedelta(days=30)
) -> DataFrame:
    """List live cards whose contract or passport is invalid now (``in_force``) or within the notice period."""

    def read_live_versions(dimension: Dimension) -> DataFrame:
        return store.read(dimension).where(is_live() & isnotnull(dimension.key))

    def min_per_key(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.min(column).alias(column) for column in columns]
        )

    # Only the earliest expiry matters, so aggregate before each join to avoid fan-out.
    clients = with_listed_dt(read_live_versions(CLIENTS), store)
    clients = min_per_key(clients, ["client_id"], ["passport_valid_to", "listed_dt"])
    accounts = read_live_versions(ACCOUNTS).withColumnRenamed("client", "client_id")
    accounts = min_per_key(accounts, ["account", "client_id"], ["valid_to"])
    expiry_columns = [
        col(column).alias(reason)
        for reason, column in get_document_expiry_columns("listed_dt").items()
    ]
    expiring = (
        lookup_join(accounts, clients, ["client_id"], "inner")
        .unpivot(["account", "client_id"], expiry_columns, "reason", "limit_dt")
        .where(col("limit_dt") < moment(now + notice_period))
    )
    cards = (
        read_live_versions(CARDS)
        .select(strip_padding("card_num").alias("card_num"), "account")
        .distinct()
    )
    stop_list = lookup_join(cards, expiring, ["account"], "inner")
    stop_list = min_per_key(
        stop_list, ["card_num", "client_id", "reason"], ["limit_dt"]
    )
    return stop_list.withColumn("in_force", col("limit_dt") < moment(now))


def _merge_contiguous_periods(
    periods: ValidityPeriods, value_column: str
) -> ValidityPeriods:
    """Merge overlapping or adjacent periods that have the same key and value."""
    keys = [periods.key, value_column]
    hot_groups = (
        None if periods.crowded is None else find_hot_groups(periods.rows, keys)
    )
    return periods.transform(
        lambda df: merge_periods(
            df, keys, EFFECTIVE_FROM, EFFECTIVE_TO, max_gap=1, hot=hot_groups
        )
    )


def build_ownership_timeline(store: DataStore) -> DataFrame:
    """Return the maximal contiguous ownership periods for each card and client."""
    projections = {
        CARDS: lambda df: df.select(
            "card_num", "account", EFFECTIVE_FROM, EFFECTIVE_TO
        ).dropna(),
        ACCOUNTS: lambda df: df.select(
            "account", "client_id", EFFECTIVE_FROM, EFFECTIVE_TO
        ).dropna(),
    }
    cards, accounts = read_valid_periods(store, projections)
    if accounts.crowded is not None:
        accounts = _merge_contiguous_periods(accounts, "client_id").pinned()
    ownership = _merge_contiguous_periods(cards.follow(accounts), "client_id").rows
    return ownership.withColumnsRenamed(
        {EFFECTIVE_FROM: "owned_from", EFFECTIVE_TO: "owned_to"}
    )
