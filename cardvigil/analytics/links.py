"""Link analysis of clients that share identifiers and cards that share terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, count_if, isnotnull, lit

from cardvigil.model import ACCOUNTS, BLACKLIST, CLIENTS
from cardvigil.operators.graph import (
    components_from_memberships,
    find_nearest_sources,
    personalised_pagerank,
)
from cardvigil.operators.skew import lookup_join
from cardvigil.sources.export import DataStore


def _read_client_versions(store: DataStore) -> DataFrame:
    return (
        store.read(CLIENTS)
        .withColumnRenamed("client_id", "node")
        .where(isnotnull("node"))
    )


def _build_client_nodes(store: DataStore) -> DataFrame:
    """Return one ``node`` per client, flagged ``listed`` if any current or past passport is blacklisted."""
    blacklist = store.read(BLACKLIST).select("passport_num", lit(True).alias("listed"))
    flagged = lookup_join(
        _read_client_versions(store), blacklist.dropna().distinct(), ["passport_num"]
    )
    return flagged.groupBy("node").agg((count("listed") > 0).alias("listed"))


def _build_membership_edges(df: DataFrame, columns: list[str]) -> DataFrame:
    """Link each node to its non-null values, prefixed by column name to prevent cross-column matches."""
    values = df.unpivot("node", columns, "kind", "value").dropna()
    return values.select(
        "node", concat_ws(":", "kind", "value").alias("link")
    ).distinct()


def _build_identifier_edges(store: DataStore) -> DataFrame:
    return _build_membership_edges(
        _read_client_versions(store), ["passport_num", "phone"]
    )


def group_linked_clients(store: DataStore) -> DataFrame:
    """Assign each client to a connected component based on shared passports or phones."""
    members = (
        _build_client_nodes(store)
        .join(
            components_from_memberships(_build_identifier_edges(store)), "node", "left"
        )
        .selectExpr("node AS client_id", "coalesce(root, node) AS group_id", "listed")
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), count_if("listed").alias("listed_members")
    )
    return lookup_join(members.drop("listed"), groups, ["group_id"], "inner")


def compute_blacklist_distances(store: DataStore) -> DataFrame:
    """Count the hops to the nearest blacklisted client via shared passports, phones or accounts."""
    clients = _build_client_nodes(store)
    account_edges = _build_membership_edges(
        store.read(ACCOUNTS).withColumnRenamed("client", "node"), ["account"]
    )
    memberships = _build_identifier_edges(store).unionByName(
        lookup_join(account_edges, clients, ["node"], "semi")
    )
    # Nearly all values belong to a single client. Pruning them leaves little to scan per iteration.
    shared_links = memberships.groupBy("link").count().where("count > 1")
    distances = find_nearest_sources(
        lookup_join(memberships, shared_links, ["link"], "semi"),
        clients.where("listed"),
    )
    return distances.selectExpr(
        "node AS client_id", "hops", "nearest AS nearest_listed"
    )


def propagate_risk(
    transactions: DataFrame, chains: DataFrame, iterations: int = 10
) -> DataFrame:
    """Score cards and terminals with personalised PageRank, seeded from cards with guessing chains."""
    edges = transactions.selectExpr("card_num AS card", "terminal").dropna().distinct()
    scores = personalised_pagerank(
        edges, chains.selectExpr("card_num AS card"), iterations
    )
    return scores.withColumnsRenamed({"side": "node_type", "node": "node_id"})
