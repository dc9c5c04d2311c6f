"""Tests for cover trees and embedding deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pytest

from cardvigil.llm import cover_tree
from cardvigil.llm.embedding_dedup import (
    SearchConfig,
    cluster_vectors,
    find_similar_pairs,
)
from tests import support
from tests.llm.brute_force import min_component_labels
from tests.llm.corpus import collect_results, with_conflicting_columns

COLUMNS = "vec_id", "n_links", "component_id", "kept"


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        support.frame(spark, rows, "vec_id long, embedding array<double>")
    )


def make_clustered_vectors(count: int, dim: int, seed: int) -> np.ndarray:
    """Sample vectors around five centres with a mix of low, medium and high noise."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(dim).normal(size=(5, dim))[
        rng.integers(5, size=count)
    ]
    noise_scales = rng.choice([0.02, 0.35, 3], (count, 1))
    return centres + noise_scales * rng.normal(size=(count, dim))


def cosine_adjacency(
    left: np.ndarray, right: np.ndarray, threshold: float = 0.9
) -> np.ndarray:
    norms = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return left @ right.T / norms >= threshold


def build_cover_tree(vectors: np.ndarray, leaf_points: int) -> cover_tree.CoverTree:
    order, nodes = cover_tree.build_tree(vectors, leaf_points)
    return cover_tree.CoverTree(vectors[order], nodes)


@pytest.mark.parametrize("length, leaf_points", [(2, 1), (3, 4), (8, 4), (64, 32)])
@pytest.mark.parametrize("threshold", [0.2, 0.9, 0.999])
def test_traversal_yields_each_similar_pair_once(length, leaf_points, threshold):
    left, right = (
        build_cover_tree(make_clustered_vectors(300, length, seed), leaf_points)
        for seed in (1, 2)
    )
    pair_counts = np.zeros((300, 300), int)
    for left_idx, right_idx, all_match in cover_tree.traverse(left, right, threshold):
        pair_counts[
            np.ix_(left_idx, right_idx) if all_match else (left_idx, right_idx)
        ] += 1
    assert (
        pair_counts == cosine_adjacency(left.vectors, right.vectors, threshold)
    ).all()


@pytest.mark.parametrize("length", [64, 1536])
def test_classifies_pairs_within_float32_error_of_threshold(length):
    samples = np.random.default_rng(0).normal(size=(2, 400, length))
    points, normals = map(cover_tree.directions, samples)
    normals = cover_tree.directions(
        normals - (normals * points).sum(axis=1, keepdims=True) * points
    )
    cosines = 0.9 + np.resize([1e-12, -1e-12], (400, 1))
    neighbours = cosines * points + np.sqrt(1 - cosines**2) * normals
    left = build_cover_tree(points, 32)
    right = build_cover_tree(neighbours, 32)
    pairs = [
        pair
        for match in cover_tree.traverse(left, right, 0.9)
        for pair in zip(*match[:2])
    ]
    assert len(pairs) == 200
    assert sorted(pairs) == list(
        zip(*np.nonzero(cosine_adjacency(left.vectors, right.vectors)))
    )


def test_nodes_cover_their_points_and_children_partition_them():
    tree = build_cover_tree(make_clustered_vectors(1000, 3, 0), 4)
    for centre, start, stop, first_child, num_children, radius in tree.nodes:
        max_angle = cover_tree.cosines_to_angles(
            tree.points[start:stop] @ tree.points[centre]
        ).max()
        assert max_angle < radius + 1e-7
        if num_children:
            children = tree.nodes[first_child : first_child + num_children]
            assert [start, *children["stop"]] == [*children["start"], stop]


def test_bounds_prune_most_comparisons_in_low_dimensions(monkeypatch):
    pair_counts = []

    def count_comparisons(left, node_a, right, node_b, threshold):
        pair_counts.append(
            (node_a["stop"] - node_a["start"]) * (node_b["stop"] - node_b["start"])
        )
        return []

    monkeypatch.setattr(cover_tree, "_compare", count_comparisons)
    tree = build_cover_tree(make_clustered_vectors(4000, 3, 0), 8)
    list(cover_tree.traverse(tree, tree, 0.9))
    assert sum(pair_counts) < 0.2 * 4000**2


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(block_vectors=40, max_cells=6)]
)
def test_link_counts_components_and_pairs_match_brute_force(spark, search):
    vectors = make_clustered_vectors(400, 6, 0)
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 150, axis=0)])
    df = make_embeddings(spark, list(enumerate(vectors.tolist())))
    adjacency = cosine_adjacency(vectors, vectors)
    components = min_component_labels(len(vectors), np.argwhere(adjacency).tolist())
    expected = [
        (i, adjacency[i].sum() - 1, root, i == root)
        for i, root in enumerate(components)
    ]
    assert sorted(collect_results(cluster_vectors(df, search), *COLUMNS)) == expected
    pairs = sorted(sorted(pair) for pair in find_similar_pairs(df, search).collect())
    assert pairs == np.argwhere(np.triu(adjacency[:400, :400], 1)).tolist()


def test_handles_invalid_vectors_and_edge_cases(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, infinity],
    ] * 2
    cases = [
        *[(i, vector, 0, i) for i, vector in enumerate(invalid_vectors)],
        (20, [1e300, 1e300], 4, 20),
        (21, [1e-320, 1e-320], 4, 20),
        *[(22, [3.0, 3.0], 4, 20)] * 2,
        (None, [1.0, 1.1], 4, 20),
        (23, [-1.0, -1.0], 0, 23),
        (24, [1.0, 1.0, 0.0], 0, 24),
        (25, [9.0, 3.0, 3.0, 1.0], 1, 25),
        (26, [1.0, 0.0, 0.0, 0.0], 1, 25),
        (27, [9.0, -3.0, -3.0, -1.000000001], 0, 27),
    ]
    actual = collect_results(
        cluster_vectors(make_embeddings(spark, [case[:2] for case in cases])), *COLUMNS
    )
    support.assert_same_rows(
        actual, [(i, n_links, root, i == root) for i, _, n_links, root in cases]
    )


def test_handles_empty_input(spark):
    assert cluster_vectors(make_embeddings(spark, [])).collect() == []
