"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each element's hash seeds a set of random points (*darts*) in the *weight* by *rank* plane. A dart
hits a weighted set if it lies below its element's weight. Every dart is hashed to one bucket, and
the signature stores each bucket's minimum-rank hit. Two signatures match in a bucket with a
probability equal to the sets' weighted Jaccard similarity. Computing ``k`` buckets for ``n``
elements takes about ``n + k log k`` darts instead of ``n k`` hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardvigil.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    slice_by_size,
    enumerate_runs,
    mix64,
)
from cardvigil.llm.characters import Words

DARTS_PER_BATCH = 100_000
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


class WeightedSets(NamedTuple):
    """Elements and positive weights of ``size`` sets, sorted by set index (``owners``)."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    size: int

    def totals(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.size)

    def reweighted(self, weight_fn: Callable[[np.ndarray], np.ndarray]) -> WeightedSets:
        return self._replace(weights=weight_fn(self.weights))

    def part(self, sets: slice) -> WeightedSets:
        span = slice(*np.searchsorted(self.owners, [sets.start, sets.stop]))
        set_ids = self.owners[span] - sets.start
        return WeightedSets(
            set_ids, self.elements[span], self.weights[span], sets.stop - sets.start
        )


def build_shingle_sets(texts: pa.Array, width: int) -> WeightedSets:
    """Build each text's set of lowercase ``width``-word shingles, weighted by frequency.

    A text with fewer words, including an empty text, yields a single shingle of all its words.
    """
    words = Words(texts, punctuated=True)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
    ngrams = np.zeros(len(hashes) - width + 1, np.uint64)
    for step in range(width):
        ngrams = ngrams * GOLDEN_GAMMA + hashes[step : step + len(ngrams)]
    sizes = np.maximum(words.counts - width + 1, 1)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    shingles = np.concatenate(
        [np.sort(ngrams[i : i + size]) for i, size in zip(starts, sizes)]
    )
    set_ids = np.repeat(np.arange(len(texts)), sizes)
    unique_idx = np.flatnonzero(changes(shingles) | changes(set_ids))
    weights = np.diff(unique_idx, append=len(shingles))
    return WeightedSets(
        set_ids[unique_idx], mix64(shingles[unique_idx]), weights, len(texts)
    )


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53


def _generate_region_darts(
    elements: np.ndarray,
    weights: np.ndarray,
    rank_limits: np.ndarray,
    weight_level: int,
    rank_level: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, hash and rank of a region's darts below each weight and rank limit.

    The region starts at weight ``2**weight_level - 1`` and rank ``2**rank_level - 1`` and extends
    to the next region. It is divided into unit-area cells with Poisson-distributed dart counts.
    """
    width = 2.0 ** (weight_level - rank_level)
    height = 2.0 ** (rank_level - weight_level)
    x_max = (weights + 1 - 2**weight_level) / width
    y_max = (rank_limits + 1 - 2**rank_level) / height
    n_columns = np.minimum(np.ceil(x_max), 2**rank_level).astype(np.int64)
    n_rows = np.minimum(np.ceil(y_max), 2**weight_level).astype(np.int64)
    element_idx, ordinal = enumerate_runs(n_columns * n_rows)
    row, column = np.divmod(ordinal, n_columns[element_idx])
    cell_keys = (
        (row << rank_level | column) << 12 | weight_level << 6 | rank_level
    ).view(np.uint64)
    cell_hashes = mix64(elements[element_idx] + cell_keys * GOLDEN_GAMMA)
    cell_idx, ordinal = enumerate_runs(
        np.searchsorted(POISSON_CDF, _hash_to_uniform(cell_hashes))
    )
    element_idx = element_idx[cell_idx]
    darts = mix64(cell_hashes[cell_idx] + ordinal.view(np.uint64))
    x = column[cell_idx] + _hash_to_uniform(darts << np.uint64(32))
    y = row[cell_idx] + _hash_to_uniform(darts)
    hits = np.flatnonzero((x < x_max[element_idx]) & (y < y_max[element_idx]))
    return element_idx[hits], darts[hits], 2**rank_level - 1 + y[hits] * height


def _generate_darts(
    sets: WeightedSets, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the set index, hash and rank of every dart that hits a set below its rank limit."""
    rank_limits = rank_limits[sets.owners]
    results = []
    for rank_level in count():
        if not len(active := np.flatnonzero(rank_limits > 2**rank_level - 1)):
            return tuple(map(np.concatenate, zip(*results)))
        for weight_level in count():
            if not len(active := active[sets.weights[active] > 2**weight_level - 1]):
                break
            inputs = sets.elements[active], sets.weights[active], rank_limits[active]
            element_idx, darts, ranks = _generate_region_darts(
                *inputs, weight_level, rank_level
            )
            results.append((sets.owners[active[element_idx]], darts, ranks))


def _find_min_rank_darts(
    sets: WeightedSets, length: int, expected_darts: float
) -> np.ndarray:
    """Return the minimum-rank dart per bucket, starting from about ``expected_darts`` per set.

    Sets that still have an empty bucket are retried with double the rank limit.
    """
    min_ranks = np.full(sets.size * length, np.inf)
    signatures = np.zeros(sets.size * length, np.uint64)
    rank_limits = expected_darts / sets.totals()
    while rank_limits.any():
        set_ids, darts, ranks = _generate_darts(sets, rank_limits)
        buckets = set_ids * length + (_hash_to_uniform(mix64(darts)) * length).astype(
            np.int64
        )
        np.minimum.at(min_ranks, buckets, ranks)
        is_min = ranks == min_ranks[buckets]
        signatures[buckets[is_min]] = darts[is_min]
        rank_limits = (
            2 * rank_limits * np.isinf(min_ranks).reshape(-1, length).any(axis=1)
        )
    return signatures.reshape(-1, length)


def compute_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Compute a signature of ``length`` dart hashes for each set. All sets must be non-empty."""
    expected_darts = length * (math.log(length) + 2)
    costs = np.bincount(sets.owners, minlength=sets.size) + int(expected_darts)
    batches = map(sets.part, slice_by_size(costs, DARTS_PER_BATCH))
    return np.concatenate(
        [_find_min_rank_darts(batch, length, expected_darts) for batch in batches]
    )


def compute_weighted_jaccard(
    sets: WeightedSets,
    weight_fn: Callable[[np.ndarray], np.ndarray],
    query_idx: np.ndarray,
    columns_at_once: int = 2048,
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity between the sets at ``query_idx`` and all sets.

    ``sets`` holds counts, which ``weight_fn`` maps to weights. Each occurrence of an element is a
    column with its marginal weight, so the weighted intersection of two sets is a dot product.
    """
    element_idx, ordinal = enumerate_runs(sets.weights)
    occurrences = sets.elements[element_idx] + ordinal.view(np.uint64)
    order = np.argsort(occurrences)
    is_first = changes(occurrences[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    order = order[is_shared]
    is_first = is_first[is_shared]
    set_ids = sets.owners[element_idx[order]]
    columns = np.cumsum(is_first) - 1
    marginal_weights = weight_fn(ordinal[order[is_first]] + 1) - weight_fn(
        ordinal[order[is_first]]
    )

    intersection = np.zeros((len(query_idx), sets.size))
    totals = sets.reweighted(weight_fn).totals()
    for start in range(0, len(marginal_weights), columns_at_once):
        batch_weights = marginal_weights[start : start + columns_at_once]
        span = slice(*np.searchsorted(columns, [start, start + len(batch_weights)]))
        membership = np.zeros((sets.size, len(batch_weights)))
        membership[set_ids[span], columns[span] - start] = 1
        intersection += (membership[query_idx] * batch_weights) @ membership.T
    intersection[np.arange(len(query_idx)), query_idx] = totals[query_idx]
    return intersection / (totals[query_idx, None] + totals - intersection)
