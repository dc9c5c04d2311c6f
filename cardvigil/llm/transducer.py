"""Deterministic transducers, compiled lazily and vectorised over the chunks of a text.

Each chunk maps an entry state to an exit state and the sum of its outputs. These maps compose
associatively, so a prefix scan finds every chunk's actual entry state and the cumulative output
before it (Mytkowicz et al., "Data-Parallel Finite-State Machines", 2014).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import NamedTuple

import numpy as np

from cardvigil.llm.arrays import GOLDEN_GAMMA, enumerate_runs

CHUNK = 128
WARMUP_SYMBOLS = 16
CHUNKS_AT_ONCE = 10_000
SYMBOL_BITS = 10
OUTPUT_MASK = (1 << SYMBOL_BITS) - 1
STATE_BITS = 32
EMPTY = -1


class TransducerOutput(NamedTuple):
    """Per-symbol outputs grouped by chunk, and the cumulative output before each chunk."""

    outputs: np.ndarray
    totals: np.ndarray

    def totals_through(self, positions: np.ndarray) -> np.ndarray:
        chunk_ids, offsets = np.divmod(positions, CHUNK)
        prefix_mask = np.arange(CHUNK) <= offsets[:, None]
        return self.totals[chunk_ids] + self.outputs[chunk_ids].sum(
            axis=1, where=prefix_mask
        )


class _StateMaps(NamedTuple):
    """The exit state, successor lane and outputs of each lane, a (chunk, entry state) pair."""

    exits: np.ndarray
    successors: np.ndarray
    outputs: np.ndarray


class _TransitionTable:
    """An open-addressing hash table from ``state | symbol`` to ``next state | output``."""

    def __init__(self, bits: int = 12) -> None:
        self._clear(bits)

    def _clear(self, bits: int) -> None:
        self._bits, self._used = bits, 0
        self._keys, self._values = np.full((2, 1 << bits), EMPTY, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = (
            keys.astype(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - self._bits)
        ).view(np.int64)
        probing = np.flatnonzero(self._keys.take(slots) != keys)
        while len(probing := probing[self._keys[slots[probing]] != EMPTY]):
            slots[probing] = (slots[probing] + 1) & (len(self._keys) - 1)
            probing = probing[self._keys[slots[probing]] != keys[probing]]
        return slots

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._values.take(self._slots(keys))

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        if (min_capacity := 3 * (self._used + len(keys))) > len(self._keys):
            occupied = self._keys != EMPTY
            keys = np.append(keys, self._keys[occupied])
            values = np.append(values, self._values[occupied])
            self._clear(min_capacity.bit_length())
        self._used += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]


class Transducer:
    """A table-driven state machine defined by ``step(state, symbol) -> (state, output)``.

    Symbols and outputs must be less than 1,024. Transitions are compiled on first use, and the
    table is reset once it exceeds ``max_states`` states.
    """

    def __init__(
        self,
        start: Hashable,
        step: Callable[[Hashable, int], tuple[Hashable, int]],
        max_states: int = 400_000,
    ) -> None:
        self._start = start
        self._step = step
        self._max_states = max_states
        self._clear()

    def _clear(self) -> None:
        self._states, self._numbers, self._table = (
            [self._start],
            {self._start: 0},
            _TransitionTable(),
        )

    def _number(self, state: Hashable) -> int:
        if (state_id := self._numbers.setdefault(state, len(self._states))) == len(
            self._states
        ):
            self._states.append(state)
        return state_id

    def _compile(self, key: int) -> int:
        state, output = self._step(self._states[key >> SYMBOL_BITS], key & OUTPUT_MASK)
        return self._number(state) << SYMBOL_BITS | output

    def _advance(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the chunks in lockstep from ``states``, and return their exit states and outputs."""
        transitions = states.astype(np.int32) << SYMBOL_BITS
        outputs = np.empty(chunks.shape[::-1], np.int16)
        for position, symbols in enumerate(np.ascontiguousarray(chunks.T)):
            keys = transitions & ~OUTPUT_MASK | symbols
            transitions = self._table.get(keys)
            if len(misses := np.flatnonzero(transitions == EMPTY)):
                new_keys, inverse = np.unique(keys[misses], return_inverse=True)
                compiled = np.array(
                    list(map(self._compile, new_keys.tolist())), np.int32
                )
                self._table.add(new_keys, compiled)
                transitions[misses] = compiled[inverse]
            outputs[position] = transitions & OUTPUT_MASK
        return transitions >> SYMBOL_BITS, outputs.T

    def _state_maps(self, initial_state: Hashable, chunks: np.ndarray) -> _StateMaps:
        """Compute each chunk's state map, covering every exit state of the previous chunk.

        A *lane* is a (chunk, entry state) pair. The result has one row per evaluated lane, and
        lane 0 is the first chunk in ``initial_state``. There are too many states to enumerate, so
        each chunk's entry state is first predicted from a short warm-up. Where the state depends on
        a longer context, as in a run of one letter, a missing state is tried speculatively on an
        increasing number of chunks.
        """
        predicted_states, _ = self._advance(
            np.zeros(len(chunks) - 1), chunks[:-1, -WARMUP_SYMBOLS:]
        )
        pending = np.arange(len(chunks)) << STATE_BITS | np.append(
            self._number(initial_state), predicted_states
        )
        lanes = pending[:0]
        exits = pending[:0]
        outputs = []
        lookahead = 1
        while len(pending):
            chunk_ids, entry_states = np.divmod(pending, 1 << STATE_BITS)
            exit_states, emitted = self._advance(entry_states, chunks[chunk_ids])
            next_lanes = (chunk_ids + 1) << STATE_BITS | exit_states
            lanes = np.append(lanes, pending)
            exits = np.append(exits, next_lanes)
            outputs.append(emitted)
            missing = np.setdiff1d(next_lanes, lanes)
            pending = np.setdiff1d(
                _propagate_entry_states(missing, lookahead, len(chunks)), lanes
            )
            lookahead *= 2
        order = np.argsort(lanes)
        successors = order.take(
            np.searchsorted(lanes, exits, sorter=order), mode="clip"
        )
        return _StateMaps(
            exits % (1 << STATE_BITS), successors, np.concatenate(outputs)
        )

    def run(self, symbols: np.ndarray) -> TransducerOutput:
        """Run the transducer from its start state. The last chunk is padded with symbol 0."""
        chunks = np.pad(symbols, (0, CHUNK - len(symbols) % CHUNK)).reshape(-1, CHUNK)
        result = TransducerOutput(
            np.empty(chunks.shape, np.int16), np.empty(len(chunks), np.int64)
        )
        state, total = self._start, 0
        for batch_start in range(0, len(chunks), CHUNKS_AT_ONCE):
            if len(self._states) > self._max_states:
                self._clear()
            batch = slice(batch_start, batch_start + CHUNKS_AT_ONCE)
            maps = self._state_maps(state, chunks[batch])
            sums = maps.outputs.sum(axis=1)
            lanes, totals = _prefix_scan(maps.successors, sums, len(chunks[batch]))
            result.outputs[batch], result.totals[batch] = (
                maps.outputs[lanes],
                total + totals,
            )
            state = self._states[maps.exits[lanes[-1]]]
            total = total + totals[-1] + sums[lanes[-1]]
        return result


def _propagate_entry_states(
    lanes: np.ndarray, lookahead: int, num_chunks: int
) -> np.ndarray:
    """Pair each lane's entry state with up to ``lookahead`` chunks, starting at its own.

    The result is capped at roughly one pass over all chunks.
    """
    lookahead = min(lookahead, num_chunks // max(len(lanes), 1) + 1)
    lane_indices, chunk_offsets = enumerate_runs(
        np.minimum(lookahead, num_chunks - (lanes >> STATE_BITS))
    )
    return lanes[lane_indices] + (chunk_offsets << STATE_BITS)


def _prefix_scan(
    successors: np.ndarray, sums: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` lanes on the path from lane 0, and their exclusive prefix sums.

    Uses pointer jumping: each step composes the maps with themselves, doubling the known prefix.
    """
    lanes, totals = np.zeros((2, 1), np.int64)
    while len(lanes) < count:
        totals = np.append(totals, totals + sums[lanes])
        lanes = np.append(lanes, successors[lanes])
        sums = sums + sums[successors]
        successors = successors[successors]
    return lanes[:count], totals[:count]
