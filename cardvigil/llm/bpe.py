"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent token pair is the
encoding of its own bytes. Each prefix of a text therefore has exactly one valid last token: the one
that can follow the last token of the preceding prefix. A table of these last tokens gives the
encoding of every prefix, can be extended incrementally, and changes only near an edit.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, get, lit, split, transform, unhex

from cardvigil.llm.arrays import to_binary_array, flatten_strings, to_list_array
from cardvigil.llm.documents import sanitize_text
from cardvigil.llm.splitter import PIECE_START_FLAG, mark_piece_starts, piece_start_mask
from cardvigil.llm.vocabulary import NUM_BYTE_TOKENS, NO_TOKEN, ROOT, Vocabulary
from cardvigil.llm.workers import apply_model

MAX_CACHED_PIECES = 400_000


def iter_last_tokens(
    vocabulary: Vocabulary,
    symbols: Iterable[int],
    active_states: Sequence[tuple[int, int]] = ((ROOT, NO_TOKEN),),
) -> Iterator[int]:
    """Yield the last token of each byte prefix. Bytes may be marked with ``PIECE_START_FLAG``.

    ``active_states`` holds a (trie node, previous token) pair for each partially matched token.
    """
    get_child = vocabulary.children.get
    can_follow = vocabulary.can_follow
    vocab_size = len(vocabulary.tokens)
    for byte in symbols:
        if byte >= PIECE_START_FLAG:
            byte, active_states = byte - PIECE_START_FLAG, [(ROOT, NO_TOKEN)]
        active_states = [
            (child, prev_token)
            for node, prev_token in active_states
            if (child := get_child(node * NUM_BYTE_TOKENS + byte)) is not None
        ]
        for node, prev_token in active_states:
            if node < vocab_size and can_follow(prev_token, node):
                active_states.append((ROOT, node))
                yield node
                break


def backtrack_tokens(vocabulary: Vocabulary, last_tokens: Sequence[int]) -> list[int]:
    """Backtrack through a last-token table to recover the encoding of its longest prefix."""
    ids, end = [], len(last_tokens)
    while end:
        ids.append(last_tokens[end - 1])
        end -= len(vocabulary.tokens[ids[-1]])
    return ids[::-1]


class EncodedText:
    """A text and its last-token table, updated incrementally to stay exact on appends and edits."""

    def __init__(self, vocabulary: Vocabulary, text: str = "") -> None:
        self._vocabulary = vocabulary
        self.text = ""
        self._symbols = []
        self._table = []
        self._longest = max(map(len, vocabulary.tokens))
        self.append(text)

    @property
    def ids(self) -> list[int]:
        return backtrack_tokens(self._vocabulary, self._table)

    def append(self, text: str) -> int:
        return self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, stop: int, text: str) -> int:
        """Replace a range of characters and return the number of prefixes recomputed.

        Once the new entries match the old table for the length of the longest token, the rest of
        the old table is still valid and is reused.
        """
        self.text = self.text[:start] + text + self.text[stop:]
        data = np.frombuffer(self.text.encode(), np.uint8)
        old = self._symbols
        new = mark_piece_starts(data, np.array([0, len(data)])).tolist()
        prefix_len = len(os.path.commonprefix([old, new]))
        suffix_len = len(
            os.path.commonprefix([old[prefix_len:][::-1], new[prefix_len:][::-1]])
        )
        recomputed = []
        match_len = 0
        remaining = len(new) - prefix_len
        for token in iter_last_tokens(
            self._vocabulary, new[prefix_len:], self._open_tokens(prefix_len)
        ):
            match_len = (
                match_len + 1
                if remaining <= suffix_len and token == self._table[-remaining]
                else 0
            )
            recomputed.append(token)
            remaining -= 1
            if match_len > self._longest:
                break
        self._table[prefix_len : len(old) - remaining], self._symbols = recomputed, new
        return len(recomputed)

    def _open_tokens(self, end: int) -> list[tuple[int, int]]:
        """Return the active trie states after ``end`` bytes, for resuming ``iter_last_tokens``."""
        get_child, states = self._vocabulary.children.get, []
        for position in range(max(end - self._longest, 0), end):
            starts_piece, byte = divmod(self._symbols[position], PIECE_START_FLAG)
            states = [(ROOT, NO_TOKEN)] if starts_piece else states
            states = [
                (get_child(node * NUM_BYTE_TOKENS + byte), prev_token)
                for node, prev_token in states
            ]
            states = [
                *[state for state in states if state[0] is not None],
                (ROOT, self._table[position]),
            ]
        return states


class Encoder:
    """Batch encoder that encodes each distinct piece once and keeps results in an LRU cache."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    @cached_property
    def _packed_ids(self) -> Callable[[bytes], bytes]:
        @lru_cache(MAX_CACHED_PIECES)
        def encode_piece(piece: bytes) -> bytes:
            last_tokens = list(iter_last_tokens(self._vocabulary, piece))
            return array("i", backtrack_tokens(self._vocabulary, last_tokens)).tobytes()

        return encode_piece

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_strings(texts)
        piece_offsets = np.append(
            np.flatnonzero(piece_start_mask(data, text_offsets)), len(data)
        )
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        encodings = pa.array(
            list(map(self._packed_ids, distinct_pieces)), pa.large_binary()
        )
        packed, packed_offsets = flatten_strings(encodings.take(pieces.indices))
        ids = packed.view(np.int32)
        return to_list_array(
            ids,
            packed_offsets[np.searchsorted(piece_offsets, text_offsets)]
            // ids.itemsize,
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Append a ``token_ids`` column with the encoding of each text, without truncation.

    Each match of the split pattern is encoded separately, and special tokens are treated as plain
    text. Null and empty texts give an empty array. Rows are encoded independently, with no shuffle.
    """
    encoder = Encoder(vocabulary)
    ids = apply_model(
        docs.sparkSession,
        encoder.encode,
        "array<int>",
        sanitize_text(text_column),
        slab_bytes=2 << 20,
    )
    return docs.withColumn("token_ids", ids)


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes, skipping null and unknown ids."""
    hex_tokens = split(lit(" ".join(token.hex() for token in vocabulary.tokens)), " ")
    return unhex(
        array_join(transform(ids, lambda token_id: get(hex_tokens, token_id)), "")
    )
