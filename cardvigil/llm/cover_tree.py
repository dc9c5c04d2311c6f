"""Cover trees over angular distance, with dual-tree traversal.

A node covers its points within an angular radius of its centre. Its children form a net at half
that scale: they cover the same points, are separated by more than the new scale, and the first
keeps the parent's centre (Beygelzimer, Kakade and Langford, 2006). Children too small to be worth
pruning are merged into one leaf, whose points are compared with a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from cardvigil.llm.arrays import enumerate_runs

LEAF_SIZE = 32
# Bounds are widened by this angle, which far exceeds any accumulated rounding error.
ANGLE_TOLERANCE = 1e-5
ROWS_PER_BATCH = 256
NODE_DTYPE = np.dtype(
    [(name, "<i8") for name in ("centre", "start", "stop", "first_child", "children")]
    + [("radius", "<f8")]
)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by powers of two, which is exact, so products don't overflow or underflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def directions(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosines_to_angles(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1)


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree. Each node's vectors are contiguous, and the root is node 0."""

    vectors: np.ndarray
    nodes: np.ndarray

    @cached_property
    def points(self) -> np.ndarray:
        return directions(self.vectors)

    @cached_property
    def rough_points(self) -> np.ndarray:
        return self.points.astype(np.float32)


def _build_greedy_net(points: np.ndarray, scale: float) -> Iterator[np.ndarray]:
    """Yield groups of all unassigned points within ``scale`` of the first unassigned point."""
    unassigned = np.ones(len(points), bool)
    for centre in range(len(points)):
        if unassigned[centre]:
            is_covered = unassigned[centre + 1 :] & (
                points[centre + 1 :] @ points[centre] >= np.cos(scale)
            )
            group = np.append(centre, centre + 1 + np.flatnonzero(is_covered))
            unassigned[group] = False
            yield group


def build_tree(
    vectors: np.ndarray, leaf_size: int = LEAF_SIZE
) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree over non-zero vectors and return the vector permutation and the nodes."""
    points = directions(vectors)
    order = np.arange(len(vectors))
    queue, nodes = [(0, 0, len(points), np.pi)], []
    for centre, start, stop, scale in queue:
        members, first_child = order[start:stop].copy(), len(queue)
        radius = cosines_to_angles(points[members] @ points[centre]).max()
        if len(members) > leaf_size and min(radius, scale) > ANGLE_TOLERANCE:
            scale /= 2
            while scale >= radius:
                scale /= 2
            groups, offset = [
                members[group] for group in _build_greedy_net(points[members], scale)
            ], start
            children = [
                (group[0], group, scale) for group in groups if len(group) >= leaf_size
            ]
            if small_groups := [group for group in groups if len(group) < leaf_size]:
                children.append((centre, np.concatenate(small_groups), 0.0))
            for child_centre, group, child_scale in children:
                order[offset : offset + len(group)] = group
                queue.append((child_centre, offset, offset + len(group), child_scale))
                offset += len(group)
        nodes.append(
            (centre, start, stop, first_child, len(queue) - first_child, radius)
        )
    nodes = np.array(nodes, NODE_DTYPE)
    nodes["centre"] = np.argsort(order)[nodes["centre"]]
    return order, nodes


class Matches(NamedTuple):
    """Matching point indices from two trees: aligned pairs, or a cross join if ``complete``."""

    left: np.ndarray
    right: np.ndarray
    complete: bool


def traverse(left: CoverTree, right: CoverTree, threshold: float) -> Iterator[Matches]:
    """Yield every left-right point pair with cosine similarity >= ``threshold``, exactly once.

    The angle between two nodes' centres, plus or minus their radii, bounds the angle of all their
    point pairs. If the bounds are inconclusive, the node with the larger radius is expanded.
    """
    max_angle = cosines_to_angles(threshold)
    left_nodes = left.nodes[:1]
    right_nodes = right.nodes[:1]
    while len(left_nodes):
        angles = cosines_to_angles(
            _rowwise_dot(
                left.points[left_nodes["centre"]], right.points[right_nodes["centre"]]
            )
        )
        margins = left_nodes["radius"] + right_nodes["radius"] + ANGLE_TOLERANCE
        all_match = angles + margins <= max_angle
        undecided = ~all_match & (angles - margins <= max_angle)
        both_leaves = (left_nodes["children"] == 0) & (right_nodes["children"] == 0)
        for left_node, right_node in zip(left_nodes[all_match], right_nodes[all_match]):
            yield Matches(
                *[
                    np.arange(node["start"], node["stop"])
                    for node in (left_node, right_node)
                ],
                True,
            )
        for left_node, right_node in zip(
            left_nodes[undecided & both_leaves], right_nodes[undecided & both_leaves]
        ):
            yield from _compare(left, left_node, right, right_node, threshold)
        prefer_left = (right_nodes["children"] == 0) | (
            left_nodes["radius"] >= right_nodes["radius"]
        )
        expand_left = undecided & (left_nodes["children"] > 0) & prefer_left
        expand_right = undecided & ~both_leaves & ~expand_left
        left_children, right_repeated = _open(
            left, left_nodes[expand_left], right_nodes[expand_left]
        )
        right_children, left_repeated = _open(
            right, right_nodes[expand_right], left_nodes[expand_right]
        )
        left_nodes = np.append(left_children, left_repeated)
        right_nodes = np.append(right_repeated, right_children)


def _open(
    tree: CoverTree, nodes: np.ndarray, paired_nodes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Expand nodes into their children, repeating each parent's paired node for every child."""
    parent_indices, child_offsets = enumerate_runs(nodes["children"])
    return (
        tree.nodes[nodes["first_child"][parent_indices] + child_offsets],
        paired_nodes[parent_indices],
    )


def _find_leaf_candidates(
    left: CoverTree, one: np.void, right: CoverTree, other: np.void, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate points from the left leaf, with the right points they may match.

    Single precision is sufficient here. The margin is twice the maximum rounding error in the dot
    product of two unit vectors, so there are no false negatives.
    """
    min_cosine = threshold - (left.vectors.shape[1] + 3) * np.finfo(np.float32).eps
    right_points = right.rough_points[other["start"] : other["stop"]].T
    for batch_start in range(one["start"], one["stop"], ROWS_PER_BATCH):
        is_candidate = (
            left.rough_points[
                batch_start : min(batch_start + ROWS_PER_BATCH, one["stop"])
            ]
            @ right_points
            >= min_cosine
        )
        if len(rows := np.flatnonzero(is_candidate.any(axis=1))):
            yield batch_start + rows, other["start"] + np.flatnonzero(
                is_candidate[rows].any(axis=0)
            )


def _compare(
    left: CoverTree, one: np.void, right: CoverTree, other: np.void, threshold: float
) -> Iterator[Matches]:
    """Compare two leaves, recomputing cosines near the threshold from the original vectors."""
    for rows, columns in _find_leaf_candidates(left, one, right, other, threshold):
        cosines = (left.points[rows] @ right.points[columns].T).ravel()
        if len(candidates := np.flatnonzero(cosines >= threshold - ANGLE_TOLERANCE**2)):
            left_indices = rows[candidates // len(columns)]
            right_indices = columns[candidates % len(columns)]
            is_match = cosines[candidates] >= threshold + ANGLE_TOLERANCE**2
            a = rescale_vectors(left.vectors[left_indices[~is_match]])
            b = rescale_vectors(right.vectors[right_indices[~is_match]])
            is_match[~is_match] = (
                _rowwise_dot(a, b) / np.sqrt(_rowwise_dot(a, a) * _rowwise_dot(b, b))
                >= threshold
            )
            yield Matches(left_indices[is_match], right_indices[is_match], False)
