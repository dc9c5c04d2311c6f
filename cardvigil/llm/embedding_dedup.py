"""Exact near-duplicate search over embeddings using dual-tree traversal of cover trees.

The top level of the tree is an epsilon-net of at most ``max_cells`` centres, fitted on a sample.
Each distinct vector is assigned to the *cell* of its nearest centre. Cells are partitioned into
blocks of bounded size, with one cover tree per block. Cell pairs are pruned by covering radius, like
any other tree nodes, and the remaining tree pairs (*tiles*) are distributed across Spark tasks.

The sample affects only the tree structure, so no pair is ever missed. Pruning depends on the data:
vectors spread uniformly over many dimensions cannot be pruned, making the search quadratic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from cardvigil.llm import cover_tree
from cardvigil.llm.arrays import union_components
from cardvigil.llm.cover_tree import CoverTree, cosines_to_angles, directions
from cardvigil.llm.documents import (
    attach,
    take_bounded_sample,
    project,
    with_struct_fields,
)
from cardvigil.llm.workers import apply_model
from cardvigil.operators.graph import connected_components
from cardvigil.operators.skew import lookup_join
from cardvigil.storage.scratch import pin

SAMPLE_PER_CELL = 8
PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Minimum cosine similarity for a match, and partitioning settings for the search."""

    threshold: float = 0.9
    block_vectors: int = 16_384
    max_cells: int = 1_024


@dataclass(frozen=True)
class _CoarseQuantizer:
    """Assigns vectors to the nearest centre's cell, or to cell -1 if their dimension differs."""

    centres: np.ndarray

    @classmethod
    def fit(cls, sample: list[list[float]], n_cells: int) -> _CoarseQuantizer:
        """Select centres by farthest-first traversal, so every prefix forms an epsilon-net."""
        if not sample:
            return cls(np.ones((1, 1)))
        dim = np.bincount(list(map(len, sample))).argmax()
        points = directions(
            np.array(sorted(vector for vector in sample if len(vector) == dim))
        )
        centre_idx = []
        max_cosines = np.full(len(points), -np.inf)
        for _ in range(min(n_cells, len(points))):
            centre_idx.append(max_cosines.argmin())
            max_cosines = np.maximum(max_cosines, points @ points[centre_idx[-1]])
        return cls(points[centre_idx])

    def place(self, batch: pa.Array) -> pa.Array:
        same_dim = batch.value_lengths().to_numpy() == self.centres.shape[1]
        vectors = (
            batch.filter(same_dim)
            .flatten()
            .to_numpy()
            .reshape(-1, self.centres.shape[1])
        )
        cosines = directions(vectors) @ self.centres.T
        cells = np.full(len(batch), -1)
        angles = np.full(len(batch), np.pi)
        cells[same_dim], angles[same_dim] = cosines.argmax(axis=1), cosines_to_angles(
            cosines.max(axis=1)
        )
        return pa.StructArray.from_arrays([cells, angles], ["cell", "angle"])

    def neighbours(self, cells: pa.Table, threshold: float) -> pa.Table:
        """Return the cell pairs whose covering balls are close enough to contain a match."""
        cell_ids = cells["cell"].to_numpy()
        radii = cells["radius"].to_numpy()
        angles = cosines_to_angles(self.centres[cell_ids] @ self.centres[cell_ids].T)
        in_range = angles - (
            radii[:, None] + radii
        ) - cover_tree.ANGLE_TOLERANCE <= cosines_to_angles(threshold)
        left, right = np.nonzero(
            in_range & in_range.T & ((cell_ids[:, None] < 0) == (cell_ids < 0))
        )
        columns = cell_ids[left], cell_ids[right], cells["blocks"].take(right)
        return pa.table(list(columns), ["cell", "other_cell", "other_blocks"])


def _build_tree_row(block: pa.Table) -> pa.Table:
    """Build a block's cover tree and serialize it as a single row."""
    vectors = (
        block["vector"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    order, nodes = cover_tree.build_tree(vectors)
    members = np.column_stack([block["node"], block["copies"]])
    arrays = {"vectors": vectors[order], "members": members[order], "nodes": nodes}
    block_key = {name: block[name][:1] for name in ("length", "cell", "block")}
    return pa.table(
        block_key | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _deserialize_tree(row: dict) -> tuple[CoverTree, np.ndarray, np.ndarray]:
    nodes, row_counts = np.frombuffer(row["members"], np.int64).reshape(-1, 2).T
    vectors = np.frombuffer(row["vectors"]).reshape(len(nodes), -1)
    return (
        CoverTree(vectors, np.frombuffer(row["nodes"], cover_tree.NODE_DTYPE)),
        nodes,
        row_counts,
    )


def _load_tile_trees(
    batches: Iterable[pa.RecordBatch],
) -> list[tuple[CoverTree, np.ndarray, np.ndarray]]:
    """Load a tile's trees: two for a block pair, one for a self-join, none if a block is empty."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    return (
        list(map(_deserialize_tree, rows)) if len(rows) == 2 or rows[0]["alone"] else []
    )


def _summarise_tile_matches(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's matching row count and connected component root within a tile."""
    if not (trees := _load_tile_trees(batches)):
        return
    nodes, row_counts = (
        np.concatenate([tree[field] for tree in trees]) for field in (1, 2)
    )
    match_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right, all_match in cover_tree.traverse(
        trees[0][0], trees[-1][0], threshold
    ):
        right = right + len(nodes) - len(trees[-1][1])
        for src, dst in [(left, right), (right, left)][: len(trees)]:
            np.add.at(
                match_counts,
                src,
                row_counts[dst].sum() if all_match else row_counts[dst],
            )
        if all_match:
            left, right = np.append(left, right), np.full(
                len(left) + len(right), left[0]
            )
        roots = union_components(roots, left, right)
    yield pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": match_counts}
    ).filter(match_counts > 0)


def _list_pairs(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    if not (trees := _load_tile_trees(batches)):
        return
    for left, right, all_match in cover_tree.traverse(
        trees[0][0], trees[-1][0], threshold
    ):
        pair_batches = [(left, right)]
        if all_match:
            chunks = np.array_split(left, len(left) * len(right) // PAIRS_PER_BATCH + 1)
            pair_batches = (
                (np.repeat(chunk, len(right)), np.tile(right, len(chunk)))
                for chunk in chunks
            )
        for src, dst in pair_batches:
            pairs = pa.record_batch(
                {"node": trees[0][1][src], "other": trees[-1][1][dst]}
            )
            yield pairs if len(trees) == 2 else pairs.filter(src < dst)


def _cast_vector(vector_column: str) -> Column:
    return col(vector_column).cast("array<double>")


def _deduplicate_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = project(
        df, id=col(id_column).cast("long"), vector=_cast_vector(vector_column)
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid = vectors.where(is_finite & exists("vector", lambda value: value != 0))
    nodes = valid.groupBy("vector").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    return pin(nodes.withColumn("node", monotonically_increasing_id()), "vectors")


def _build_tiles(nodes: DataFrame, config: SearchConfig) -> GroupedData:
    """Build one tree per block and group them by the block pairs left after top-level pruning."""
    spark = nodes.sparkSession
    n_cells = min(2 * nodes.count() // config.block_vectors + 1, config.max_cells)
    sample = take_bounded_sample(
        nodes.select("vector"), SAMPLE_PER_CELL * n_cells
    ).collect()
    quantizer = _CoarseQuantizer.fit([row.vector for row in sample], n_cells)
    assignment = apply_model(
        spark, quantizer.place, "cell long, angle double", col("vector")
    )
    assigned = pin(with_struct_fields(nodes, assignment), "placed")
    n_blocks = ceil(count("*") / config.block_vectors).alias("blocks")
    cells = (
        assigned.groupBy("cell").agg(F.max("angle").alias("radius"), n_blocks).toArrow()
    )

    assigned = assigned.join(
        broadcast(spark.createDataFrame(cells)), "cell"
    ).withColumns(
        {"length": size("vector"), "block": pmod(xxhash64("node"), col("blocks"))}
    )
    trees = assigned.groupBy("length", "cell", "block").applyInArrow(
        _build_tree_row,
        "length int, cell long, block long, vectors binary, members binary, nodes binary",
    )
    neighbours = spark.createDataFrame(quantizer.neighbours(cells, config.threshold))
    trees = trees.join(broadcast(neighbours), "cell")
    trees = trees.withColumn(
        "other_block", expr("explode(sequence(0, other_blocks - 1))")
    )
    keys = array("cell", "block"), array("other_cell", "other_block")
    trees = trees.withColumns(
        {"tile": sort_array(array(*keys)), "alone": keys[0] == keys[1]}
    )
    return trees.groupBy("length", "tile")


def find_similar_pairs(
    df: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return all matching pairs of distinct vectors as ``(id, other_id)``, using their smallest ids.

    The pair count is quadratic in the size of a dense cluster, so prefer ``cluster_vectors`` for
    deduplication.
    """

    def list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _list_pairs(batches, config.threshold)

    nodes = _deduplicate_vectors(df, id_column, vector_column)
    pairs = _build_tiles(nodes, config).applyInArrow(
        list_pairs, "node long, other long"
    )
    ids = nodes.select("node", "id")
    id_pairs = lookup_join(
        lookup_join(pairs, ids, ["node"]), ids.toDF("other", "other_id"), ["other"]
    )
    return id_pairs.select("id", "other_id")


def cluster_vectors(
    df: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors and append ``n_links``, ``component_id`` and ``kept``.

    Two rows match if their cosine similarity, in double precision, is at least the threshold.
    ``n_links`` counts the other rows matched directly, including duplicates. ``component_id`` is the
    smallest id in the row's connected component, and ``kept`` is true if that is the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match.
    Vectors of different dimensions never match each other.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _summarise_tile_matches(batches, config.threshold)

    nodes = _deduplicate_vectors(df, id_column, vector_column)
    matches = _build_tiles(nodes, config).applyInArrow(
        summarise, "node long, root long, links long"
    )
    matches = pin(matches, "links")
    components = connected_components(matches.select("node", "root"))
    counts = matches.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    node_roots = lookup_join(nodes, components, ["node"]).withColumn(
        "root", coalesce("root", "node")
    )
    component_ids = node_roots.groupBy("root").agg(F.min("id").alias("component_id"))
    results = lookup_join(
        lookup_join(node_roots, counts, ["node"]), component_ids, ["root"]
    )
    results = results.select("vector", "n_links", "component_id")

    row_id = col(id_column).cast("long")
    is_valid = isnotnull("n_links")
    clustered = attach(
        df, results, {"vector": _cast_vector(vector_column)}
    ).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": when(is_valid, col("component_id")).otherwise(row_id),
        }
    )
    return clustered.withColumn("kept", row_id.eqNullSafe(col("component_id")))
