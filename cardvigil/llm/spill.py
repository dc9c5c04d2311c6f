"""Arrays and priority queues that spill to disk when they exceed a task's memory budget.

Like Spark's own spill files, these are in the executor's scratch directory and belong to one task.
They are anonymous, deleted when the task ends, and recreated if it is retried.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

ITEM_DTYPE = np.dtype(np.int64)


@dataclass(frozen=True)
class MemoryBudget:
    """The in-memory byte limit for one array or queue, and the number of items per batch."""

    resident_bytes: int = 32 << 20
    batch: int = 1 << 15

    def array(self, length: int, dtype: np.typing.DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the budget."""
        if length * np.dtype(dtype).itemsize <= self.resident_bytes:
            return np.zeros(length, dtype)
        with create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def batches(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self.batch, length))
            for start in range(0, length, self.batch)
        ]


def create_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


class BucketQueue:
    """A priority queue of 64-bit items with one FIFO bucket per key range."""

    def __init__(
        self, bounds: np.ndarray, budget: MemoryBudget, file: BinaryIO
    ) -> None:
        self._bounds = bounds
        self._budget = budget
        self._file = file
        self._resident = 0
        self._recent: dict[int, deque[np.ndarray]] = defaultdict(deque)
        self._spilled: dict[int, deque[tuple[int, int]]] = defaultdict(
            deque
        )  # offsets and sizes

    def push(self, keys: np.ndarray, items: np.ndarray) -> None:
        """Enqueue items, which must be sorted by key."""
        offsets = np.searchsorted(keys, self._bounds)
        for bucket in np.flatnonzero(np.diff(offsets)).tolist():
            self._recent[bucket].append(
                items[offsets[bucket] : offsets[bucket + 1]].copy()
            )
        self._resident += items.nbytes
        if self._resident > self._budget.resident_bytes:
            self._spill()

    def _spill(self) -> None:
        for bucket, buffered in self._recent.items():
            if buffered:
                items = np.concatenate(buffered)
                spilled = self._spilled[bucket]
                for batch_slice in self._budget.batches(len(items)):
                    spilled.append(
                        (
                            self._file.seek(0, os.SEEK_END),
                            self._file.write(items[batch_slice]),
                        )
                    )
                buffered.clear()
        self._resident = 0

    def drain(self, bucket: int) -> Iterator[np.ndarray]:
        """Yield a bucket's items in roughly batch-sized chunks, including any pushed meanwhile."""
        buffered = self._recent[bucket]
        spilled = self._spilled[bucket]
        while buffered or spilled:
            chunks, item_count = [], 0
            while (buffered or spilled) and item_count < self._budget.batch:
                if spilled:
                    offset, size = spilled.popleft()
                    self._file.seek(offset)
                    chunks.append(np.frombuffer(self._file.read(size), ITEM_DTYPE))
                else:
                    chunks.append(buffered.popleft())
                    self._resident -= chunks[-1].nbytes
                item_count += len(chunks[-1])
            yield np.concatenate(chunks)
        del self._recent[bucket], self._spilled[bucket]
