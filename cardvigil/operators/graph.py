"""Graph algorithms implemented as iterative joins and aggregations.

No task collects an unbounded group: minima and sums are partially aggregated before the shuffle,
and joins on a node use ``lookup_join``, so that high-degree nodes are spread across tasks.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from cardvigil.operators.frames import union_by_name
from cardvigil.operators.skew import find_hot_groups, lookup_join, max_group_rows
from cardvigil.storage.scratch import pin, scratch_path

ITERATIONS_PER_QUERY = 10
# BFS splits the remaining graph into components at this hop count, and at each power of it.
SPLIT_HOPS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, its component's smallest node. Roots are omitted.

    ``edges`` has two columns. Large-star and small-star steps alternate until every component is a
    star, which takes a logarithmic number of iterations even on a long chain (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014).
    """
    node_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = pin(oriented_edges.where("node != root").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = pin(_small_star(_large_star(edges)), "edges")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbours, ["root"])
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup_join(edges, min_neighbours, ["node"], "inner")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    not_converged = bool_or("points") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def components_from_memberships(memberships: DataFrame) -> DataFrame:
    """Compute the ``connected_components`` of nodes that share links."""
    # Connecting a link's members to one representative gives the same components as all pairs.
    representatives = memberships.groupBy("link").agg(F.min("node").alias("holder"))
    return connected_components(
        lookup_join(memberships, representatives, ["link"]).select("node", "holder")
    )


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its ``nearest`` source and its distance in ``hops``.

    Runs a multi-source breadth-first search (BFS), breaking ties by the smallest source. Two nodes
    are one hop apart if they share a ``link`` in ``memberships``. Each iteration advances one hop
    by joining through links instead of pairing their members. If the search doesn't end quickly,
    the remaining nodes are split into components: unreachable ones are dropped, each small one is
    finished in a single task regardless of depth, and only large ones need further iterations.
    """
    spark = memberships.sparkSession
    memberships = pin(memberships, "memberships")
    levels_path = scratch_path(spark, "levels")
    level = sources.select("node", col("node").alias("nearest"))
    reader = spark.read.schema(level.schema)
    recent_frontiers = []
    component_results = []
    next_split = SPLIT_HOPS
    for hops in count():
        level.write.parquet(f"{levels_path}/hops={hops}")
        frontier = reader.parquet(f"{levels_path}/hops={hops}")
        if frontier.isEmpty():
            break
        if hops == next_split:
            visited = spark.read.parquet(levels_path).where(col("hops") < hops)
            small_components, memberships = _split(
                memberships.join(visited, "node", "anti"), frontier
            )
            component_results.append(_finish_bfs_per_component(small_components, hops))
            next_split *= SPLIT_HOPS
        # Only nodes in the last two levels can be revisited.
        recent_frontiers = [frontier, *recent_frontiers[:1]]
        links = _propagate_nearest(
            lookup_join(memberships, frontier, ["node"], "inner"), "link"
        )
        neighbours = _propagate_nearest(
            lookup_join(memberships, links, ["link"], "inner"), "node"
        )
        level = neighbours.join(union_by_name(recent_frontiers), "node", "anti")
    return union_by_name([spark.read.parquet(levels_path), *component_results])


def _split(memberships: DataFrame, frontier: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the memberships reachable from the frontier into small and large components."""
    memberships = pin(memberships, "memberships")
    with_roots = lookup_join(
        lookup_join(memberships, components_from_memberships(memberships), ["node"]),
        frontier,
        ["node"],
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    is_small = F.count("*") <= max_group_rows(memberships.sparkSession)
    size_flags = with_roots.groupBy("root").agg(
        when(F.count("nearest") > 0, is_small).alias("small")
    )
    reachable = pin(
        lookup_join(with_roots, size_flags.dropna(), ["root"], "inner"), "components"
    )
    return reachable.where("small"), reachable.where("NOT small").select("node", "link")


def _finish_bfs_per_component(components: DataFrame, start_hops: int) -> DataFrame:
    """Finish the BFS within each component, from its frontier (nodes with a ``nearest``)."""
    output_schema = components.select(
        "node", "nearest", lit(None).cast("int").alias("hops")
    ).schema

    def run_bfs(table: pa.Table) -> pa.Table:
        links_by_node, nodes_by_link, level = defaultdict(list), defaultdict(list), {}
        columns = table.select(["node", "link", "nearest"]).to_pydict()
        for node, link, nearest in zip(*columns.values()):
            links_by_node[node].append(link)
            nodes_by_link[link].append(node)
            level |= {} if nearest is None else {node: nearest}
        visited, records, hops = set(level), [], start_hops
        while level:
            hops, frontier, level = (
                hops + 1,
                sorted(level.items(), key=lambda item: item[1]),
                {},
            )
            for node, nearest in frontier:
                new_nodes = (
                    set().union(
                        *[nodes_by_link.pop(link, []) for link in links_by_node[node]]
                    )
                    - visited
                )
                level |= dict.fromkeys(new_nodes, nearest)
                visited |= new_nodes
            records += [
                {"node": node, "nearest": level[node], "hops": hops} for node in level
            ]
        arrow_schema = table.select(["node", "nearest"]).schema.append(
            pa.field("hops", pa.int32())
        )
        return pa.Table.from_pylist(records, arrow_schema)

    return components.groupBy("root").applyInArrow(run_bfs, output_schema)


def _propagate_nearest(df: DataFrame, target_col: str) -> DataFrame:
    return df.groupBy(target_col).agg(F.min("nearest").alias("nearest"))


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run exactly ``steps`` PageRank updates on a bipartite graph, restarting at ``seeds``.

    ``edges`` has one column per side and no duplicates. ``seeds`` has the first of those columns.
    The result has each node's ``side`` (its column name), ``node``, ``degree`` and ``score``.

    One side's scores depend only on the other side's scores from the previous step. Each iteration
    therefore propagates two consecutive steps in a single direction, which halves the work.
    """
    src, dst = seed_side, _ = edges.columns
    seeds = pin(seeds.distinct().withColumn("seeded", lit(True)), "seeds")
    edges = pin(lookup_join(edges, seeds, [seed_side]), "edges")
    hot_by_side = {side: find_hot_groups(edges, [side]) for side in (src, dst)}
    seed_count = edges.where("seeded").select(seed_side).distinct().count()

    def restart_probability(side: str) -> Column:
        seed_weight = 1 / seed_count if seed_count and side == seed_side else 0.0
        return when(bool_or("seeded"), seed_weight).otherwise(0.0)

    def aggregate_by_node(
        df: DataFrame, side: str, current_score: Column, next_score: Column
    ) -> DataFrame:
        degree = F.count("*").alias("degree")
        return df.groupBy(side).agg(
            degree, current_score.alias("now"), next_score.alias("following")
        )

    def propagate_scores(scores: DataFrame, src: str, dst: str) -> DataFrame:
        current_score, next_score = (
            (1 - damping) * restart_probability(dst)
            + damping * F.sum(col(score_col) / col("degree"))
            for score_col in ("now", "following")
        )
        return aggregate_by_node(
            lookup_join(edges, scores, [src], "inner", hot_by_side[src]),
            dst,
            current_score,
            next_score,
        )

    scores = aggregate_by_node(
        edges, src, restart_probability(src), (1 - damping) * restart_probability(src)
    )
    for step in range(1, steps):
        scores = propagate_scores(scores, src, dst)
        src, dst = dst, src
        # Iterations within one query reuse the edge shuffles, so truncate lineage only rarely.
        if step % ITERATIONS_PER_QUERY == 0 or step == steps - 1:
            scores = pin(scores, "scores")
    final_scores = [
        scores.select(lit(src), src, "degree", "following"),
        propagate_scores(scores, src, dst).select(lit(dst), dst, "degree", "now"),
    ]
    return union_by_name(
        df.toDF("side", "node", "degree", "score") for df in final_scores
    )
