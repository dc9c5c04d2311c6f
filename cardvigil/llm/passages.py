"""Executor-side steps of substring deduplication.

A *window* is a byte string of the given length. Its *anchor* (minimizer) is the minimum hash of its
shorter substrings, so equal windows have equal anchors. Adjacent windows usually share an anchor
position too, and then form one *passage*. A *run* is any range of windows, by ``start`` and count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cardvigil.llm import arrays
from cardvigil.llm.documents import DOCUMENT_KEY
from cardvigil.llm.induced_sort import sort_suffixes, unpack
from cardvigil.llm.spill import MemoryBudget, create_spill_file

CHUNK_BYTES = 1 << 20
HASH_BATCH_SIZE = 1 << 15
POSITION_BITS = 17


def _build_coverage_mask(
    size: int, starts: np.ndarray, lengths: np.ndarray, signs=1
) -> np.ndarray:
    """Return a mask of the positions where the signs of the covering ranges sum to more than 0."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(signs))
    np.subtract.at(deltas, starts + lengths, np.int32(signs))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of True between offsets. Return segment indices, relative starts and lengths."""
    edges = np.flatnonzero(np.diff(np.insert(mask, offsets[1:], False), prepend=False))
    padded_offsets = offsets + np.arange(len(offsets))
    segment_indices = np.searchsorted(padded_offsets, edges[::2], "right") - 1
    return (
        segment_indices,
        edges[::2] - padded_offsets[segment_indices],
        edges[1::2] - edges[::2],
    )


def _build_run_batch(
    rows: pa.RecordBatch, row_indices, starts, windows, **extra_columns
) -> pa.RecordBatch:
    key_columns = {name: rows[name].take(row_indices) for name in DOCUMENT_KEY}
    run_columns = {
        "start": starts.astype(np.int32),
        "windows": windows.astype(np.int32),
    }
    return pa.record_batch(key_columns | run_columns | extra_columns)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in arrays.slice_by_bytes(batch["text"], CHUNK_BYTES)
    )


@dataclass(frozen=True)
class WindowSearch:
    length: int
    budget: MemoryBudget

    def _least_hashes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the leftmost position of each window's minimum hash, and each position's hash."""
        hashes = data.astype(np.uint64)
        width = 1
        factor = int(arrays.GOLDEN_GAMMA)
        while 2 * width <= self.length // 3:
            hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
            width, factor = 2 * width, factor**2 % 2**64
        minima = arrays.mix64(hashes).view(np.int64) << POSITION_BITS | np.arange(
            len(hashes)
        )
        span, target_span = 1, self.length - width + 1
        while step := min(span, target_span - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return minima & (1 << POSITION_BITS) - 1, hashes.view(np.int64)

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply ``_least_hashes`` in batches to data of any length, with one entry per byte."""
        positions, hashes = np.zeros((2, len(data)), np.int64)
        for start in range(0, len(data) - self.length + 1, HASH_BATCH_SIZE):
            batch_positions, batch_hashes = self._least_hashes(
                data[start : start + HASH_BATCH_SIZE + self.length - 1]
            )
            (
                positions[start : start + len(batch_positions)],
                hashes[start : start + len(batch_hashes)],
            ) = (start + batch_positions, batch_hashes)
        return positions, hashes

    def _bytes(
        self, data: np.ndarray, starts: np.ndarray, windows: np.ndarray
    ) -> list[bytes]:
        content = data.tobytes()
        ends = starts + windows + self.length - 1
        return [
            content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def passages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the passages of every text, each with its anchor and a digest of its bytes.

        ``repeated`` flags anchors that occur more than once in a chunk; ``echo`` all but the first.
        """
        for rows in _split_batches(batches):
            data, offsets = arrays.flatten_strings(rows["text"])
            anchor_positions, hashes = self._anchors(data)
            ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
            boundaries = np.append(arrays.changes(anchor_positions), True)
            boundaries[offsets] = boundaries[ends] = True
            boundaries = np.flatnonzero(boundaries)
            row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            in_bounds = boundaries[:-1] < ends[row_indices]
            row_indices = row_indices[in_bounds]
            starts = boundaries[:-1][in_bounds]
            windows = np.diff(boundaries)[in_bounds]
            digests = np.fromiter(
                map(xxh3_64_intdigest, self._bytes(data, starts, windows)), "u8"
            )
            anchors = hashes[anchor_positions[starts]]
            _, first_indices, inverse_indices, counts = np.unique_all(anchors)
            yield _build_run_batch(
                rows,
                row_indices,
                starts - offsets[row_indices],
                windows,
                anchor=anchors,
                digest=digests.view(np.int64),
                repeated=counts[inverse_indices] > 1,
                echo=first_indices[inverse_indices] != np.arange(len(anchors)),
            )

    def copy_out(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the bytes of each text's sorted ``runs``, merging adjacent runs in one shard."""
        for rows in _split_batches(batches):
            data, offsets = arrays.flatten_strings(rows["text"])
            row_indices = pc.list_parent_indices(rows["runs"]).to_numpy()
            starts, windows, shards, is_hot = map(
                np.asarray, rows["runs"].flatten().flatten()
            )
            skipped = (
                offsets[row_indices] + starts - arrays.lengths_to_offsets(windows)[:-1]
            )
            is_boundary = (
                arrays.changes(row_indices)
                | arrays.changes(skipped)
                | arrays.changes(shards)
            )
            group_starts = np.flatnonzero(is_boundary | is_hot)
            row_indices = row_indices[group_starts]
            starts = starts[group_starts]
            windows = np.add.reduceat(windows, group_starts)
            texts = pa.array(
                self._bytes(data, offsets[row_indices] + starts, windows), pa.binary()
            )
            extra_columns = {
                "shard": shards[group_starts],
                "crowded": is_hot[group_starts],
                "text": texts,
            }
            yield _build_run_batch(rows, row_indices, starts, windows, **extra_columns)

    def originals(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the runs of first-occurrence windows, given a shard's runs in corpus order."""
        with create_spill_file() as file:
            sizes, schema = [], None
            for rows in _split_batches(batches):
                sizes.append(pc.sum(pc.binary_length(rows["text"])).as_py())
                schema = rows.schema
                file.write(rows.serialize())

            def read_spilled_batches() -> Iterator[tuple]:
                file.seek(0)
                for start, size in zip(arrays.lengths_to_offsets(sizes), sizes):
                    rows = pa.ipc.read_record_batch(pa.ipc.read_message(file), schema)
                    yield rows, slice(start, start + size), *arrays.flatten_strings(
                        rows["text"]
                    )

            symbols = self.budget.array(sum(sizes) + 1, np.uint16)
            is_first = self.budget.array(len(symbols), bool)
            for rows, chunk, data, offsets in read_spilled_batches():
                symbols[chunk] = data + np.uint16(1)
                is_first[chunk] = _build_coverage_mask(
                    len(data), offsets[:-1], rows["windows"].to_numpy()
                )
            self._strike_repeats(
                sort_suffixes(symbols, 257, self.length, self.budget), is_first
            )
            for rows, chunk, _, offsets in read_spilled_batches():
                row_indices, starts, windows = _find_runs(is_first[chunk], offsets)
                yield _build_run_batch(
                    rows,
                    row_indices,
                    rows["start"].to_numpy()[row_indices] + starts,
                    windows,
                )

    def _strike_repeats(
        self, suffixes: Iterable[np.ndarray], windows: np.ndarray
    ) -> None:
        """Unmark, in place, all but the earliest of each suffix array group of equal windows."""
        carryover = np.zeros(0, np.int64)
        for positions, lcp_lengths in map(unpack, suffixes):
            group_ids = np.cumsum(lcp_lengths < self.length)
            marked_indices = np.flatnonzero(windows[positions])
            members = np.append(carryover, positions[marked_indices])
            member_group_ids = np.append(
                np.zeros_like(carryover), group_ids[marked_indices]
            )
            group_starts = np.flatnonzero(arrays.changes(member_group_ids))
            first_positions = np.minimum.reduceat(members, group_starts)
            windows[members] = False
            windows[first_positions] = True
            carryover = first_positions[member_group_ids[group_starts] == group_ids[-1]]

    def cut(self, texts: pa.Array, runs: pa.Array) -> pa.Array:
        """Remove the windows covered by runs with sign 1 and not cancelled by runs with sign -1."""
        data, offsets = arrays.flatten_strings(texts)
        starts, windows, signs = map(np.asarray, runs.flatten().flatten())
        starts = offsets[pc.list_parent_indices(runs).to_numpy()] + starts
        row_indices, starts, windows = _find_runs(
            _build_coverage_mask(len(data), starts, windows, signs), offsets
        )
        is_removed = _build_coverage_mask(
            len(data), offsets[row_indices] + starts, windows + self.length - 1
        )
        row_indices, starts, lengths = _find_runs(is_removed, offsets)
        span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
        kept_bytes = arrays.to_binary_array(
            data[~is_removed],
            offsets - arrays.lengths_to_offsets(lengths)[span_offsets],
        )
        columns = [arrays.to_list_array(spans, span_offsets), kept_bytes]
        return pa.StructArray.from_arrays(columns, ["removed", "kept_bytes"])
