"""Enrich transactions with their card, account, client, terminal and blacklist entries.

Card, account, client and blacklist are pre-joined into the *holders* of the cards in use. The much
larger transaction table then needs two joins instead of five, and the second shares its shuffle
with the windows partitioned by card.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    expr,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    when,
)

from cardvigil.fraud.rules import (
    LOOKBACK_ROWS,
    get_document_expiry_columns,
    matches_guessing_pattern,
    build_lag_specs,
)
from cardvigil.fraud.scope import JOIN_COLUMNS, Scope
from cardvigil.functions.measures import all_of, to_indicator
from cardvigil.functions.text import strip_padding
from cardvigil.functions.times import day_of, moment, seconds_between
from cardvigil.functions.versions import not_deleted
from cardvigil.model import (
    ACCOUNTS,
    BANK_DIMENSIONS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    TERMINALS,
    TRANSACTIONS,
    Dimension,
)
from cardvigil.operators.bloom import prefilter_by_keys
from cardvigil.operators.copies import compress_duplicates, expand_duplicates
from cardvigil.operators.frames import union_by_name, explode_labels
from cardvigil.operators.periods import (
    EFFECTIVE_FROM,
    EFFECTIVE_TO,
    ValidityPeriods,
    max_key_versions,
)
from cardvigil.operators.sequences import Sequences, running_sum
from cardvigil.operators.sizing import max_task_rows, repartition_by_size
from cardvigil.operators.skew import (
    HotGroups,
    find_hot_groups,
    hot_groups_by,
    lookup_join,
    fanout_join,
    salted_join,
)
from cardvigil.session import run_concurrently
from cardvigil.sources.export import DataStore
from cardvigil.storage.scratch import pin


class VersionMode(Enum):
    """Which versions of a card, account, client or terminal a transaction is joined to."""

    # Every version, including tombstones. A relocated terminal then matches two cities at once.
    ALL = "all"
    # Only the versions valid at the time of the transaction.
    AS_OF = "as_of"


# Join key for each dimension history.
DIMENSION_JOIN_KEYS = {
    CARDS: "card_num",
    ACCOUNTS: "account",
    CLIENTS: "client_id",
    TERMINALS: "terminal",
}

# A card or terminal with more rows than this can fan out a few transactions into a hot group.
MAX_FAN_OUT = 1_000

# Rows are ordered by time, with every other input column as a tie-breaker for deterministic
# results. Holder and terminal columns are packed into two structs, which Spark copies whole.
_VERSION_START_COLUMNS = [f"{dimension.name}_from" for dimension in DIMENSIONS]
_LEADING_ORDER = ["trans_date", "trans_id", *_VERSION_START_COLUMNS, "card_num"]
_ROW_ORDER = [
    *_LEADING_ORDER,
    *TRANSACTIONS.columns[3:],
    "holder",
    "site",
    "entry_dt",
    "copy_no",
]
_HOLDER_COLUMNS = [
    *["stored_card_num", "account", "cards_to", "cards_deleted"],
    *["valid_to", "client_id", "accounts_to", "accounts_deleted"],
    *[*CLIENTS.attributes, "clients_to", "clients_deleted"],
]
_TERMINAL_COLUMNS = [*TERMINALS.attributes, "terminals_to", "terminals_deleted"]


def read_joinable_history(stored: DataStore, dimension: Dimension) -> DataFrame:
    return normalize_join_keys(dimension, stored.read(dimension))


def normalize_join_keys(dimension: Dimension, history: DataFrame) -> DataFrame:
    """Normalize a history's join key names and values to match the referencing tables."""
    if dimension is CARDS:
        history = history.withColumns(
            {"stored_card_num": col("card_num"), "card_num": strip_padding("card_num")}
        )
    return history.withColumnsRenamed(
        {"client": "client_id", "terminal_id": "terminal"}
    )


def read_valid_periods(
    stored: DataStore, projections: dict[Dimension, Callable[[DataFrame], DataFrame]]
) -> list[ValidityPeriods]:
    """Read the non-deleted versions of each dimension and apply its projection."""

    def read_periods(dimension: Dimension) -> ValidityPeriods:
        versions = read_joinable_history(stored, dimension).where(not_deleted())
        return ValidityPeriods.of(
            projections[dimension](versions), DIMENSION_JOIN_KEYS[dimension]
        )

    return run_concurrently(
        stored.spark, [partial(read_periods, dimension) for dimension in projections]
    )


def _with_prefixed_validity(dimension: Dimension, history: DataFrame) -> DataFrame:
    """Copy the validity columns to dimension-prefixed names, such as ``cards_from``."""
    suffixes = {EFFECTIVE_FROM: "from", EFFECTIVE_TO: "to", "deleted_flg": "deleted"}
    alias_exprs = [
        f"{column} AS {dimension.name}_{suffix}" for column, suffix in suffixes.items()
    ]
    return history.selectExpr("* EXCEPT (deleted_flg)", *alias_exprs)


@dataclass(frozen=True)
class AllVersionsHistory:
    """A history joined by key alone, with the same join interface as ``ValidityPeriods``."""

    rows: DataFrame
    key: str
    crowded: HotGroups | None = None

    @classmethod
    def of(cls, stored: DataStore, dimension: Dimension) -> AllVersionsHistory:
        versions = _with_prefixed_validity(
            dimension, read_joinable_history(stored, dimension)
        )
        return cls(
            versions.drop(EFFECTIVE_FROM, EFFECTIVE_TO), DIMENSION_JOIN_KEYS[dimension]
        )

    def measured(self) -> AllVersionsHistory:
        """Detect keys with very many versions so that their joins can be split across tasks."""
        max_versions = max_key_versions(self.rows.sparkSession)
        keyed = self.rows.where(isnotnull(self.key))
        return replace(self, crowded=find_hot_groups(keyed, [self.key], max_versions))

    def joined_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        return fanout_join(df, self.rows, self.key, how, self.crowded)

    def follow(self, other: AllVersionsHistory) -> AllVersionsHistory:
        return self.transform(other.joined_to)

    def transform(
        self, row_transform: Callable[[DataFrame], DataFrame]
    ) -> AllVersionsHistory:
        return replace(self, rows=row_transform(self.rows))

    def attach(
        self, events: DataFrame, time_column: str, *, hot: HotGroups | None = None
    ) -> DataFrame:
        return salted_join(events, self.rows, [self.key], "inner", hot)


History = AllVersionsHistory | ValidityPeriods


def _read_histories(
    stored: DataStore, versions: VersionMode, *dimensions: Dimension
) -> list[History]:
    def read_all_versions(dimension: Dimension) -> AllVersionsHistory:
        history = AllVersionsHistory.of(stored, dimension)
        return history.measured() if dimension in (ACCOUNTS, CLIENTS) else history

    if versions is VersionMode.ALL:
        return run_concurrently(
            stored.spark, [partial(read_all_versions, d) for d in dimensions]
        )
    return read_valid_periods(
        stored, {d: partial(_with_prefixed_validity, d) for d in dimensions}
    )


def _filter_to_scope(scope: Scope, cards: History, *others: History) -> list[History]:
    """Prune the histories to the versions that the transactions in scope can match."""
    if isinstance(cards, AllVersionsHistory):
        return [cards.transform(scope.used_cards), *others]
    return [
        cards.transform(scope.while_used),
        *[h.transform(scope.meanwhile) for h in others],
    ]


def build_card_holders(stored: DataStore, versions: VersionMode) -> History:
    """Join each card version to its account versions and their client versions."""
    cards, accounts, clients = _read_histories(stored, versions, *BANK_DIMENSIONS)
    return cards.follow(accounts).follow(clients)


def _read_blacklist(stored: DataStore) -> AllVersionsHistory:
    return AllVersionsHistory(stored.read(BLACKLIST), BLACKLIST.key).measured()


def join_blacklist(df: DataFrame, stored: DataStore) -> DataFrame:
    """Left join the blacklist on passport: one row per entry, or a null ``entry_dt`` if none."""
    return _read_blacklist(stored).joined_to(df, "left")


def _pack_struct(df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    columns_sql = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({columns_sql})", f"struct({columns_sql}) AS {name}"
    )


def _pack_terminal_sites(terminals: DataFrame) -> DataFrame:
    """Pack each terminal version's city into a ``site`` struct.

    The other attributes are only tie-breakers, so a rank replaces them.
    """
    rank = dense_rank().over(
        Window.partitionBy("terminal", "terminals_from").orderBy(*_TERMINAL_COLUMNS)
    )
    site = struct(rank.alias("site_no"), "terminal_city")
    keyed = terminals.where(isnotnull("terminal"))
    return pin(keyed.withColumn("site", site).drop(*_TERMINAL_COLUMNS), "sites")


def _unpack_structs(df: DataFrame) -> DataFrame:
    return df.select("*", "holder.*", "site.terminal_city")


@dataclass(frozen=True)
class PreparedTransactions:
    """Transactions profiled for skew, with duplicates compressed, for joins in any version mode.

    ``hot_rows`` is the subset of ``rows`` that belongs to ``hot_cards``.
    """

    rows: DataFrame
    scope: Scope
    hot_cards: HotGroups | None
    hot_terminals: HotGroups | None
    hot_rows: DataFrame | None

    @classmethod
    def of(cls, transactions: DataFrame | PreparedTransactions) -> PreparedTransactions:
        if isinstance(transactions, PreparedTransactions):
            return transactions
        joinable = transactions.where(all_of(map(isnotnull, JOIN_COLUMNS)))
        scope = Scope.of(joinable)
        df = compress_duplicates(
            joinable, scope.floods, leading=LOOKBACK_ROWS, trailing=1
        )
        hot_cards = scope.hot_cards
        hot_terminals = scope.hot_terminals
        if scope.floods:
            hot_cards, hot_terminals = hot_groups_by(df, [["card_num"], ["terminal"]])
        return cls(
            df,
            scope,
            hot_cards,
            hot_terminals,
            df.where(hot_cards.member) if hot_cards else None,
        )

    @classmethod
    def shared(cls, transactions: DataFrame) -> PreparedTransactions:
        """Prepare transactions for reuse across several enrichments.

        Hot-card rows are materialized once to avoid a full scan per enrichment. This is skipped
        if they make up at least half of the rows, as a copy would then save nothing.
        """
        prepared = cls.of(transactions)
        if not prepared.hot_cards or 2 * prepared.hot_cards.size >= prepared.scope.size:
            return prepared
        return replace(prepared, hot_rows=pin(prepared.hot_rows, "hot-cards"))


class Enrichment:
    """Transactions joined to their dimensions: one row per combination of versions, by ``day``.

    Transactions with no matching card, account, client or terminal are dropped.
    """

    def __init__(
        self,
        transactions: DataFrame | PreparedTransactions,
        stored: DataStore,
        versions: VersionMode = VersionMode.ALL,
    ):
        self._spark = stored.spark
        tasks = [
            partial(PreparedTransactions.of, transactions),
            partial(_read_histories, stored, versions, *DIMENSIONS),
            partial(_read_blacklist, stored),
        ]
        prepared, histories, blacklist = run_concurrently(self._spark, tasks)
        cards, accounts, clients, terminals = _filter_to_scope(
            prepared.scope, *histories
        )

        def materialize_holders(df: DataFrame) -> DataFrame:
            return pin(
                _pack_struct(
                    blacklist.joined_to(df, "left"), "holder", _HOLDER_COLUMNS
                ),
                "holders",
            )

        tasks = [
            lambda: cards.follow(accounts)
            .follow(clients)
            .transform(materialize_holders),
            lambda: terminals.transform(_pack_terminal_sites),
        ]
        self._holders, self._terminals = run_concurrently(self._spark, tasks)
        self._scope = prepared.scope
        self._floods = prepared.scope.floods
        self._transactions = prepared.rows
        self._hot_rows = prepared.hot_rows
        self._hot_cards = prepared.hot_cards
        self._hot_terminals = prepared.hot_terminals

    def card_days(self, *columns: str) -> DataFrame:
        """Select columns from the enriched rows, which include the per-card window features."""
        compressed = self._folded_days().rows().select(*columns, "copies")
        return self._unfolded(compressed).select(*columns)

    def card_findings(self, rules: Mapping[str, Column]) -> DataFrame:
        """Return each ``card_days`` row once per violated rule, labelled by ``event_type``."""
        return self._unfolded(
            explode_labels(self._folded_days().rows(), "event_type", rules)
        )

    def first_rows_at_risk(self) -> DataFrame:
        """Return each at-risk client's first row of each day, across all their cards.

        The few clients with an expired or blacklisted document are selected before transactions
        are joined. Spark then applies the rank limit within each task before the shuffle, so a hot
        client causes no skew.
        """
        is_expired = least(*get_document_expiry_columns().values()) < moment(
            self._scope.last
        )
        holder_details = self._holders.rows.select("holder.*", "entry_dt")
        at_risk_clients = (
            holder_details.where(is_expired).select("client_id").distinct()
        )
        same_client = col("holder.client_id").eqNullSafe(col("client_id"))
        at_risk_holders = self._holders.transform(
            lambda df: df.join(at_risk_clients, same_client, "semi")
        )
        joined = self._join_few(at_risk_holders)
        client_day_window = Window.partitionBy("holder.client_id", "day").orderBy(
            *_ROW_ORDER
        )
        ranked = joined.withColumn("client_seq", row_number().over(client_day_window))
        return _unpack_structs(ranked.where("client_seq = 1"))

    def numbered_rows(self, *columns: str) -> DataFrame:
        """Select ``card_days`` columns plus ``client_seq``, the row number per client and day."""
        # The row's position within its card breaks remaining ties, keeping both orders consistent.
        partition_keys = ["client_id", "day"]
        sort_keys = [*_LEADING_ORDER, "card_place"]
        required_columns = dict.fromkeys(
            [*columns, *partition_keys, *sort_keys, "copies"]
        )
        rows = self._folded_days().with_places("card_place").rows()
        rows = Sequences.of(
            pin(rows.select(*required_columns), "card-days"), partition_keys, sort_keys
        )
        rows = self._unfolded(rows.running(client_seq=running_sum("copies")).rows())
        return rows.select(*columns, expr("client_seq - copy_offset AS client_seq"))

    def _unfolded(self, df: DataFrame) -> DataFrame:
        if not self._floods:
            return df.withColumn("copy_offset", lit(0))
        return expand_duplicates(df, self._floods.pieces)

    def _folded_days(self) -> Sequences:
        """Order the rows by card and day, and add the lead and lag features.

        Duplicates stay compressed, with ``copies`` counting the rows that each one represents.
        """
        features = {
            "gap_next_s": seconds_between("trans_date", "next_dt"),
            "span_three_s": seconds_between("date_back3", "trans_date"),
            "guess_flag": to_indicator(matches_guessing_pattern(rejects=2)),
        }
        lead_specs = {
            "next_dt": ("trans_date", 1),
            "next_city": ("site.terminal_city", 1),
        }
        return (
            self._by_card_and_day()
            .shift(**lead_specs, **build_lag_specs(LOOKBACK_ROWS))
            .transform(lambda df: _unpack_structs(df).withColumns(features))
        )

    def _by_card_and_day(self) -> Sequences:
        """Join the dimensions and partition the rows by card and day.

        Group sizes are estimated from the transactions, unless a dimension has a high fan-out.
        """
        partition_keys = ["card_num", "day"]
        df = self._transactions
        hot = self._hot_cards
        fan_out_checks = [
            partial(find_hot_groups, dimension.rows, [dimension.key], MAX_FAN_OUT)
            for dimension in (self._holders, self._terminals)
        ]
        if any(run_concurrently(self._spark, fan_out_checks)):
            joined = self._holders.attach(self._locate(df), "trans_date", hot=hot)
            return Sequences.of(pin(joined, "joined"), partition_keys, _ROW_ORDER)

        def join_subset(subset: DataFrame, hot: HotGroups | None) -> DataFrame:
            subset = self._hot_rows if hot else subset
            return self._join_part(self._holders, self._scope.size, subset, hot)

        return Sequences.split(df, partition_keys, _ROW_ORDER, hot, expand=join_subset)

    def _join_few(self, holders: History) -> DataFrame:
        """Join a subset of the holders, prefiltering large inputs by card to reduce the shuffle."""
        df, hot = self._transactions, self._hot_cards
        if self._scope.size <= max_task_rows(self._spark):
            return self._locate(holders.attach(df, "trans_date", hot=hot))
        holders = holders.transform(partial(pin, purpose="holders"))
        card_stats = lookup_join(
            self._scope.cards, holders.rows.select("card_num"), ["card_num"], "semi"
        )
        hot_rows_sum = F.sum(when(hot.member if hot else lit(False), col("rows")))
        card_count, row_count, hot_row_count = card_stats.agg(
            count("*"), F.sum("rows"), hot_rows_sum
        ).first()

        def join_subset(subset: DataFrame, hot: HotGroups | None) -> DataFrame:
            subset = prefilter_by_keys(
                subset, "card_num", holders.rows.select("card_num"), card_count
            )
            return self._join_part(holders, row_count or 0, subset, hot)

        non_hot_joined = join_subset(df.where(~hot.member) if hot else df, None)
        if not hot_row_count:
            return non_hot_joined
        # Repartition because a single file may hold all the rows of a hot card.
        hot_joined = repartition_by_size(
            join_subset(self._hot_rows, hot), hot_row_count, *TRANSACTIONS.columns
        )
        return union_by_name([non_hot_joined, hot_joined])

    def _join_part(
        self,
        holders: History,
        row_count: int,
        transactions: DataFrame,
        hot: HotGroups | None,
    ) -> DataFrame:
        """Join either the hot-card transactions or the rest. ``row_count`` is the total of both."""
        with_terminal = self._locate(transactions)
        if hot:
            # Materialize the few hot holders separately so Spark sees that it can broadcast them.
            holders = holders.transform(lambda df: pin(df.where(hot.member)))
            return holders.attach(with_terminal, "trans_date", hot=hot)
        # Shuffle while the rows are still narrow, even if the holders can be broadcast.
        return holders.attach(
            repartition_by_size(with_terminal, row_count, "card_num"), "trans_date"
        )

    def _locate(self, transactions: DataFrame) -> DataFrame:
        with_terminal = self._terminals.attach(
            transactions, "trans_date", hot=self._hot_terminals
        )
        return with_terminal.withColumn("day", day_of("trans_date"))
