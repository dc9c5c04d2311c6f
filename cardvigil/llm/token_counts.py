"""Exact BPE token counts using finite-state transducers, without materialising the tokens.

A tokenizer is compiled into two deterministic transducers. The first marks pre-token boundaries.
The second reads the marked bytes, and each of its transitions emits the number of tokens finalised
by that byte. Both are vectorised over the chunks of a batch, and a prefix scan combines the chunks.
"""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardvigil.llm.arrays import flatten_strings
from cardvigil.llm.documents import sanitize_text
from cardvigil.llm.splitter import END_OF_TEXT, PIECE_START_FLAG, mark_piece_starts
from cardvigil.llm.transducer import Transducer
from cardvigil.llm.vocabulary import NUM_BYTE_TOKENS, NO_TOKEN, ROOT, Vocabulary
from cardvigil.llm.workers import apply_model

# A state holds one triple for each candidate start position of the pre-token's last token: the
# trie node of the bytes read since that position, the previous token, and the number of preceding
# tokens not yet counted. Token length is bounded, so the number of states is finite.
INITIAL_STATE = (ROOT, NO_TOKEN, 0)


class TokenCounter:
    """Counts tokens per text. Each worker lazily compiles the transitions it needs."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    @cached_property
    def _machine(self) -> Transducer:
        return Transducer(INITIAL_STATE, self._step)

    def _step(self, state: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], int]:
        if symbol == END_OF_TEXT:
            return INITIAL_STATE, state[-1]
        if symbol >= PIECE_START_FLAG:
            next_state, emitted = self._step(INITIAL_STATE, symbol - PIECE_START_FLAG)
            return next_state, state[-1] + emitted
        vocabulary, candidates, new_candidate = self._vocabulary, [], None
        for node, prev_token, pending in zip(state[::3], state[1::3], state[2::3]):
            if (
                node := vocabulary.children.get(node * NUM_BYTE_TOKENS + symbol)
            ) is None:
                continue
            candidates += node, prev_token, pending
            if (
                not new_candidate
                and node < len(vocabulary.tokens)
                and vocabulary.can_follow(prev_token, node)
            ):
                new_candidate = ROOT, node, pending + 1
        candidates += new_candidate
        num_finalised = min(candidates[2::3])
        candidates[2::3] = [pending - num_finalised for pending in candidates[2::3]]
        return tuple(candidates), num_finalised

    def _running_counts(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_strings(texts)
        symbols = np.insert(mark_piece_starts(data, offsets), offsets[1:], END_OF_TEXT)
        end_positions = offsets[1:] + np.arange(len(texts))
        return np.append(0, self._machine.run(symbols).totals_through(end_positions))

    def count(self, texts: pa.Array) -> pa.Array:
        special_tokens = sorted(self._vocabulary.special_strings, key=len, reverse=True)
        if not special_tokens:
            return pa.array(np.diff(self._running_counts(texts)))
        parts = pc.split_pattern_regex(texts, "|".join(map(re.escape, special_tokens)))
        offsets = parts.offsets.to_numpy()
        ordinary_counts = np.diff(self._running_counts(parts.values)[offsets])
        return pa.array(ordinary_counts + np.diff(offsets) - 1)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text, without truncation.

    No BOS or EOS tokens are added, so null and empty texts count as 0. Each special token in a text
    counts as one token. Rows are processed independently, with no shuffle.
    """
    counter = TokenCounter(vocabulary)
    counts = apply_model(
        docs.sparkSession, counter.count, "long", sanitize_text(text_column)
    )
    return docs.withColumn("n_tokens", counts)
