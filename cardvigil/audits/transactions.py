"""Transaction audits: orphans, duplicates, feed file quality and control totals for reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from cardvigil.fraud.enrichment import read_joinable_history
from cardvigil.functions.measures import total
from cardvigil.functions.times import day_of
from cardvigil.model import ACCOUNTS, CARDS, CLIENTS, TERMINALS, TOTAL, TRANSACTIONS
from cardvigil.operators.facts import find_stored_matches
from cardvigil.operators.skew import find_hot_groups, lookup_join
from cardvigil.sources.export import DataStore
from cardvigil.storage.scratch import pin

# Reasons for skipping a transaction, indexed by how many card -> account -> client lookups matched.
ORPHAN_REASONS = ["no_card", "no_account", "no_client"]


def count_orphans(store: DataStore) -> DataFrame:
    """Count daily transactions by the first dimension lookup that fails in the fraud report."""

    def compute_link_depth(df: DataFrame, key: str) -> DataFrame:
        depth = (coalesce(F.max("links"), lit(0)) + 1).alias("links")
        return df.where(isnotnull(key)).groupBy(key).agg(depth)

    clients = compute_link_depth(
        store.read(CLIENTS).withColumn("links", lit(0)), "client_id"
    )
    accounts = compute_link_depth(
        lookup_join(read_joinable_history(store, ACCOUNTS), clients, ["client_id"]),
        "account",
    )
    cards = compute_link_depth(
        lookup_join(read_joinable_history(store, CARDS), accounts, ["account"]),
        "card_num",
    )
    terminals = read_joinable_history(store, TERMINALS).select(
        "terminal", lit(True).alias("known")
    )

    status = coalesce(
        get(lit(ORPHAN_REASONS), coalesce("links", lit(0))),
        when(col("known"), "linked").otherwise("no_terminal"),
    )
    joined = transactions = store.read(TRANSACTIONS)
    for join_key, lookup_df in {
        "terminal": terminals.dropna().distinct(),
        "card_num": cards,
    }.items():
        hot_groups = find_hot_groups(transactions, [join_key])
        joined = lookup_join(
            joined, pin(lookup_df, "links"), [join_key], hot=hot_groups
        )
    return joined.groupBy(
        day_of("trans_date").alias("trans_day"), status.alias("link_status")
    ).agg(
        count("*").alias("transactions"),
        count_distinct("card_num").alias("cards"),
        total("amt").alias("amt_total"),
    )


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Find duplicate transaction IDs and the columns in which their rows differ.

    Duplicates are detected on the ID column alone, so full rows are compared only for those IDs.
    """
    with_id = transactions.where(isnotnull("trans_id"))
    counts = with_id.groupBy("trans_id").count()
    duplicate_ids = pin(counts.where("count > 1").select("trans_id"), "repeated-ids")
    hot_groups = find_hot_groups(with_id, ["trans_id"])
    differing_columns = [
        when(
            (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1), name
        )
        for name in TRANSACTIONS.attributes
    ]
    return (
        lookup_join(with_id, duplicate_ids, ["trans_id"], "semi", hot_groups)
        .groupBy(*TRANSACTIONS.columns)
        .count()
        .groupBy("trans_id")
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("variants"),
            concat_ws(",", *differing_columns).alias("differing"),
            F.min("amt").alias("min_amt"),
            F.max("amt").alias("max_amt"),
        )
    )


def audit_pending_files(
    files: DataFrame, parsed: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count each pending file's invalid lines, late-arriving rows and rows with an already stored ID."""
    is_valid = isnull("reason")
    parsed = pin(
        parsed.select("file_name", "file_date", "reason", *TRANSACTIONS.columns),
        "lines",
    )
    stored_matches = pin(
        find_stored_matches(stored, parsed.where(is_valid), "trans_id").distinct(),
        "resent",
    )
    stored_ids = stored_matches.select(
        "trans_id", lit(True).alias("id_stored")
    ).distinct()
    stored_rows = stored_matches.withColumn("row_stored", lit(True))
    joined = lookup_join(
        lookup_join(parsed, stored_ids, ["trans_id"]), stored_rows, TRANSACTIONS.columns
    )

    days_late = when(is_valid, datediff("file_date", day_of("trans_date")))
    counts = joined.groupBy("file_name").agg(
        count("*").alias("data_lines"),
        count("reason").alias("invalid_lines"),
        count_if(days_late > 0).alias("late_rows"),
        greatest(F.max(days_late), lit(0)).alias("max_days_late"),
        count_if(is_valid & col("row_stored")).alias("resent_same"),
        count_if(is_valid & col("id_stored") & isnull("row_stored")).alias(
            "resent_altered"
        ),
    )
    return (
        files.select("file_name", "file_date")
        .join(counts, "file_name", "left")
        .fillna(0)
    )


def compute_control_totals(transactions: DataFrame) -> DataFrame:
    """Compute daily counts, total amount and time range. Null timestamps form their own group."""
    return transactions.groupBy(day_of("trans_date").alias("trans_day")).agg(
        count("*").alias("row_count"),
        count_distinct("trans_id").alias("distinct_ids"),
        F.sum("amt").cast(TOTAL).alias("amt_total"),
        F.min("trans_date").alias("first_dt"),
        F.max("trans_date").alias("last_dt"),
    )
