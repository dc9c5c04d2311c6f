"""Suffix and LCP array construction by induced sorting (SA-IS) with disk-backed queues.

A suffix is *S-type* if it sorts before the one that starts a symbol later, and otherwise *L-type*.
An *LMS* (leftmost S-type) suffix, or valley, is an S-type suffix preceded by an L-type one. Given
the sorted LMS suffixes, an ascending scan sorts all L-type suffixes, since each dequeued suffix
induces the one that starts just before it. A descending scan does the same for S-type suffixes. The
LMS suffixes are sorted by ranking the LMS substrings and sorting the reduced text recursively.

An *entry* packs a suffix's position with the length of its longest common prefix (LCP) with the
previous entry. The LCP is induced too: it is one more than the minimum LCP scanned since the same
symbol was last induced (Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External
Memory", 2013). All work is batched, and any array as long as the text may be memory-mapped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from cardvigil.llm.arrays import changes, slice_by_size
from cardvigil.llm.spill import BucketQueue, MemoryBudget, create_spill_file

LENGTH_BITS = 16
UNKNOWN_LCP = (1 << LENGTH_BITS) - 1
# A code is rare if its suffixes fill at most 1 / RARE_SHARE of a batch.
RARE_SHARE = 16


def unpack(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split packed entries into suffix positions and LCP lengths."""
    return entries >> LENGTH_BITS, entries & UNKNOWN_LCP


def sort_suffixes(
    symbols: np.ndarray, alphabet_size: int, max_lcp: int, budget: MemoryBudget
) -> Iterator[np.ndarray]:
    """Return batches of all suffix entries in descending order, with LCPs capped at ``max_lcp``.

    Symbols must be less than ``alphabet_size`` and end with a unique 0 sentinel.
    """
    if not 0 < max_lcp < UNKNOWN_LCP:
        raise ValueError(
            f"Common prefixes can be counted up to {UNKNOWN_LCP - 1}, not {max_lcp}."
        )
    if len(symbols) == 1:
        return iter([np.zeros(1, np.int64)])
    level = _RecursionLevel(symbols, alphabet_size, max_lcp, budget)
    return level.induce(level.sorted_valleys(), measure=True)


def _compute_lcp_lengths(
    values: np.ndarray, left: np.ndarray, right: np.ndarray, limit
) -> np.ndarray:
    """Return the LCP length for each pair of start positions, capped at ``limit``."""
    lcps = np.zeros(len(left), np.int64)
    limit = np.broadcast_to(limit, len(left))
    active, compared, width = np.flatnonzero(limit > 0), 0, 4
    while len(active):
        offsets = compared + np.arange(width)[:, None]
        lhs, rhs = (
            values.take(side[active] + offsets, mode="clip") for side in (left, right)
        )
        matches = np.logical_and.accumulate(lhs == rhs)
        lcps[active] += matches.sum(axis=0)
        compared = compared + width
        width = min(2 * width, 16)
        active = active[matches[-1] & (limit[active] > compared)]
    return np.minimum(lcps, limit)


def _query_range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range, using a sparse table."""
    levels = np.frexp(ends - starts + 1)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), np.uint16)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + ends + 1 - (1 << levels))
    )


def _sort_by_key(
    keys: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and their indices within a batch, sorted by key and then by index."""
    packed = np.sort(keys.astype(np.int64) << 24 | indices)
    return packed >> 24, packed & (1 << 24) - 1


class _MinLcpTracker:
    """Tracks the minimum LCP scanned since each code was last induced."""

    def __init__(self, num_codes: int, max_lcp: int, budget: MemoryBudget) -> None:
        self._cap = max_lcp
        self._batch = budget.array(num_codes, np.int32)
        self._to_its_end = budget.array(num_codes, np.uint16)
        self._after_batch = np.zeros(1, np.int64)

    def induce(
        self, lcps: np.ndarray, codes: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Return the LCPs of the suffixes induced by a batch, which must be sorted by code."""
        is_first = changes(codes)
        is_last = np.roll(is_first, -1)
        seen = codes[is_first]
        starts = np.append(
            np.where(is_first, 0, np.roll(sources, 1) + 1), sources[is_last] + 1
        )
        ends = np.append(sources, np.full(len(seen), len(lcps)))
        minima = _query_range_minima(np.append(lcps, self._cap), starts, ends)
        min_lcps = minima[: len(codes)]
        tail_minima = minima[len(codes) :]
        prev_minima = np.minimum(
            self._to_its_end[seen], self._after_batch[self._batch[seen]]
        )
        min_lcps[is_first] = np.minimum(min_lcps[is_first], prev_minima)
        self._to_its_end[seen], self._batch[seen] = tail_minima, len(self._after_batch)
        self._after_batch = np.append(
            np.minimum(self._after_batch, lcps.min()), self._cap
        )
        return np.minimum(min_lcps + 1, self._cap)


class _RecursionLevel:
    """One SA-IS recursion level. A position's *code* is twice its symbol, plus one if S-type."""

    def __init__(
        self,
        symbols: np.ndarray,
        alphabet_size: int,
        max_lcp: int,
        budget: MemoryBudget,
    ) -> None:
        self._symbols = symbols
        self._cap = max_lcp
        self._budget = budget
        self._codes = budget.array(len(symbols), np.min_scalar_type(2 * alphabet_size))
        counts = budget.array(2 * alphabet_size, np.int64)
        self._codes[-1] = counts[1] = 1
        for batch in reversed(budget.batches(len(symbols) - 1)):
            current = symbols[batch]
            following = symbols[batch.start + 1 : batch.stop + 1]
            is_s_type = np.append(current < following, self._codes[batch.stop] & 1)
            mismatches = np.where(
                current != following, np.arange(len(current)), len(current)
            )
            is_s_type = is_s_type[np.minimum.accumulate(mismatches[::-1])[::-1]]
            self._codes[batch] = codes = 2 * current.astype(np.int64) + is_s_type
            np.add.at(counts, codes, 1)
        # A bucket is one frequent code, or a range of rare ones whose suffixes fit into one batch.
        bounds = [0]
        for batch in budget.batches(len(counts)):
            is_frequent = counts[batch] > budget.batch // RARE_SHARE
            sizes = np.where(is_frequent, budget.batch + 1, counts[batch])
            bounds += [
                batch.start + bucket.stop
                for bucket in slice_by_size(sizes, budget.batch)
            ]
        self._bounds = np.array(bounds)

    def _valleys_among(self, positions: np.ndarray) -> np.ndarray:
        s_type = self._codes.take(positions) & 1
        prev_s_type = self._codes.take(positions - 1) & 1
        return positions.compress(s_type > prev_s_type)

    def _gather(self, batches: Iterable[np.ndarray], capacity: int) -> np.ndarray:
        buffer = self._budget.array(capacity, np.int64)
        offset = 0
        for batch in batches:
            buffer[offset : offset + len(batch)] = batch
            offset += len(batch)
        return buffer[:offset]

    def sorted_valleys(self) -> Iterator[np.ndarray]:
        """Yield batches of LMS suffix entries in ascending order."""
        budget, size = self._budget, len(self._codes)
        position_batches = (
            np.arange(batch.start, batch.stop) for batch in budget.batches(size)
        )
        lms_positions = self._gather(
            map(self._valleys_among, position_batches), size // 2
        )
        ranks, num_distinct = self._name_stretches(lms_positions)
        if num_distinct < len(lms_positions):
            descending = sort_suffixes(
                ranks, num_distinct, (self._cap + 1) // 2, budget
            )
            descending = self._gather(descending, len(lms_positions))
        else:
            descending = budget.array(len(lms_positions), np.int64)
            for batch in budget.batches(len(lms_positions)):
                descending[::-1][ranks[batch]] = (
                    np.arange(batch.start, batch.stop) << LENGTH_BITS
                )
        last_position = 0
        for indices, reduced_lcps in map(unpack, self._backwards(descending)):
            positions = lms_positions[indices]
            lcps = np.minimum(
                lms_positions[indices + reduced_lcps] - positions, self._cap
            )
            previous = np.append(last_position, positions[:-1])
            last_position = positions[-1]
            extra = _compute_lcp_lengths(
                self._symbols, previous + lcps, positions + lcps, self._cap - lcps
            )
            yield positions << LENGTH_BITS | lcps + extra

    def _name_stretches(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct substrings."""
        budget = self._budget
        batches = self._budget.batches(len(lms_positions))
        dtype = np.min_scalar_type(len(lms_positions))
        index_lookup = budget.array(len(self._codes) // 2 + 1, dtype)
        for batch in batches:
            index_lookup[lms_positions[batch] >> 1] = np.arange(batch.start, batch.stop)
        ranks = budget.array(len(lms_positions), dtype)
        num_distinct = 0
        last = len(self._codes) - 2
        for entries in self.induce(
            (lms_positions[batch] << LENGTH_BITS for batch in batches), measure=False
        ):
            if len(starts := self._valleys_among(entries >> LENGTH_BITS)):
                indices = index_lookup[starts >> 1]
                lengths = lms_positions.take(indices + 1, mode="clip") - starts + 1
                is_new = (
                    _compute_lcp_lengths(
                        self._codes, np.append(last, starts[:-1]), starts, lengths
                    )
                    < lengths
                )
                ranks[indices] = num_distinct + np.cumsum(is_new)
                num_distinct = num_distinct + int(is_new.sum())
                last = starts[-1]
        for batch in batches:
            ranks[batch] = num_distinct - ranks[batch]
        return ranks, num_distinct

    def induce(
        self, lms_entries: Iterable[np.ndarray], measure: bool
    ) -> Iterator[np.ndarray]:
        """Induce all entries in descending order. LCPs are valid only if ``measure`` is set."""
        ascending = self._sweep(lms_entries, True, measure)
        l_type = (
            batch.compress(self._codes.take(batch >> LENGTH_BITS) & 1 == 0)
            for batch in ascending
        )
        return self._sweep(
            self._backwards(self._gather(l_type, len(self._codes))), False, measure
        )

    def _backwards(self, entries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of entries in reverse, giving each entry its former successor's LCP."""
        last_lcp = 0
        for batch in reversed(self._budget.batches(len(entries))):
            positions, lcps = unpack(entries[batch][::-1])
            yield positions << LENGTH_BITS | np.append(last_lcp, lcps[:-1])
            last_lcp = lcps[-1]

    def _sweep(
        self, seeds: Iterable[np.ndarray], ascending: bool, measure: bool
    ) -> Iterator[np.ndarray]:
        """Yield the seeds with all L-type suffixes (ascending) or all S-type ones (descending)."""
        with create_spill_file() as spill_file:
            queue = BucketQueue(self._bounds, self._budget, spill_file)
            for entries in seeds:
                codes, order = _sort_by_key(
                    self._codes[entries >> LENGTH_BITS], np.arange(len(entries))
                )
                queue.push(codes, entries[order])
            lcp_tracker = _MinLcpTracker(self._bounds[-1], self._cap, self._budget)
            last_position = 0 if ascending else len(self._codes) - 1
            for bucket in range(len(self._bounds) - 1)[:: 1 if ascending else -1]:
                low, high = self._bounds[bucket : bucket + 2]
                for batch_index, entries in enumerate(queue.drain(bucket)):
                    if high - low > 1:
                        entries = self._complete(entries, low, high, ascending)
                    elif batch_index == 0:
                        entries[0] |= UNKNOWN_LCP
                    positions, lcps = unpack(entries)
                    predecessors, codes, is_induced = self._predecessors(
                        positions, ascending
                    )
                    if high - low > 1:
                        is_induced &= (codes < low) | (codes >= high)
                    sources = np.flatnonzero(is_induced)
                    codes, sources = _sort_by_key(codes[sources], sources)
                    induced_entries = predecessors[sources] << LENGTH_BITS
                    if measure:
                        unknown = np.flatnonzero(lcps == UNKNOWN_LCP)
                        previous = np.where(
                            unknown > 0, positions[unknown - 1], last_position
                        )
                        lcps[unknown] = _compute_lcp_lengths(
                            self._symbols, previous, positions[unknown], self._cap
                        )
                        induced_entries |= lcp_tracker.induce(lcps, codes, sources)
                    queue.push(codes, induced_entries)
                    last_position = positions[-1]
                    yield positions << LENGTH_BITS | lcps

    def _predecessors(
        self, positions: np.ndarray, ascending: bool
    ) -> tuple[np.ndarray, ...]:
        """Return the preceding positions, their codes, and a mask of those this scan induces."""
        predecessors = positions - 1
        predecessors[predecessors < 0] = len(self._codes) - 1
        codes = self._codes.take(predecessors)
        return predecessors, codes, codes & 1 != ascending

    def _complete(
        self, entries: np.ndarray, low: int, high: int, ascending: bool
    ) -> np.ndarray:
        """Sort a whole multi-code bucket, including the suffixes induced within it.

        Within a code, induced suffixes follow the queued ones, in the order of the source suffixes
        that induce them. Pointer doubling along the source chains finds that order. Their LCPs are
        marked unknown, to be computed later.
        """
        chains = [entries >> LENGTH_BITS]
        sources = [np.arange(len(entries))]
        offset = 0
        while len(chains[-1]):
            predecessors, codes, is_induced = self._predecessors(chains[-1], ascending)
            in_bucket = np.flatnonzero(is_induced & (codes >= low) & (codes < high))
            chains.append(predecessors[in_bucket])
            sources.append(offset + in_bucket)
            offset += len(predecessors)
        positions = np.concatenate(chains)
        sources = np.concatenate(sources)
        codes = self._codes[positions].astype(np.int64)
        _, order = _sort_by_key(
            codes - low if ascending else high - codes, np.arange(len(codes))
        )
        code_starts = changes(codes[order])
        group_starts = (
            code_starts | (order < len(entries)) | np.roll(order < len(entries), 1)
        )
        ranks = np.empty_like(order)
        tied = np.arange(len(order))
        while len(tied):
            ranks[order[tied]] = np.maximum.accumulate(tied * group_starts)
            tied = tied.compress(~(group_starts & np.roll(group_starts, -1)))
            members = order[tied]
            keys = ranks[members] * len(order) + ranks[sources[members]]
            keys, order[tied] = _sort_by_key(keys, members)
            group_starts, sources[members] = changes(keys), sources[sources[members]]
        entries = np.append(
            entries, positions[len(entries) :] << LENGTH_BITS | UNKNOWN_LCP
        )[order]
        return entries | code_starts * UNKNOWN_LCP
