"""Byte-level BPE vocabularies, read from ``tiktoken`` rank files or ``tokenizers`` JSON files."""

from __future__ import annotations

import base64
import json
from collections.abc import Sequence
from pathlib import Path

NUM_BYTE_TOKENS = 256
NO_TOKEN = ROOT = -1


class Vocabulary:
    """BPE tokens in merge order, starting with the single bytes. A token's id is its rank.

    ``children`` is a trie of the tokens, keyed by ``node * 256 + byte``. A token's node id is its
    token id, and prefixes that are not tokens are numbered after the last token.
    """

    def __init__(
        self, tokens: Sequence[bytes], special_strings: Sequence[str] = ()
    ) -> None:
        if sorted(tokens[:NUM_BYTE_TOKENS]) != [
            bytes([byte]) for byte in range(NUM_BYTE_TOKENS)
        ]:
            raise ValueError("The first 256 tokens must be the single bytes.")
        self.tokens = list(tokens)
        self.special_strings = list(special_strings)
        self.halves: list[tuple[int, int] | None] = [None] * NUM_BYTE_TOKENS
        self._merges: dict[tuple[int, int], int] = {}
        self.children: dict[int, int] = {}
        node_ids = {token: rank for rank, token in enumerate(tokens)}
        for rank in range(NUM_BYTE_TOKENS, len(tokens)):
            self.halves.append(self._last_merge(rank, node_ids))
            self._merges[self.halves[rank]] = rank
        for token in tokens:
            parent = ROOT
            for length, byte in enumerate(token, start=1):
                node = node_ids.setdefault(token[:length], len(node_ids))
                self.children[parent * NUM_BYTE_TOKENS + byte] = node
                parent = node

    def _last_merge(self, rank: int, ranks: dict[bytes, int]) -> tuple[int, int]:
        token = self.tokens[rank]
        for split in range(1, len(token)):
            left = ranks.get(token[:split], rank)
            right = ranks.get(token[split:], rank)
            if left < rank and right < rank and self.can_follow(left, right):
                return left, right
        raise ValueError(f"Token {rank} is not a merge of two earlier tokens.")

    def can_follow(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the two tokens' concatenated bytes as the same two tokens.

        Their merges are undone in reverse order. The pair is valid unless, at some step, the two
        subtokens adjacent to the boundary would have merged before the merge just undone.
        """
        if left == NO_TOKEN:
            return True
        rank_limit = len(self.tokens)
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            if left < NUM_BYTE_TOKENS and right < NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self.halves[left][1]
            else:
                # Merges of equal rank apply left to right, so the one at the boundary comes first.
                rank_limit = right + 1
                right = self.halves[right][0]
        return False


def read_ranks(path: str | Path) -> Vocabulary:
    """Read a ``tiktoken`` rank file, with a base64-encoded token and its rank on each line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    tokens = {int(rank): base64.b64decode(token) for token, rank in filter(None, lines)}
    return Vocabulary([tokens[rank] for rank in range(len(tokens))])


def read_tokenizer_json(path: str | Path) -> Vocabulary:
    """Read a plain byte-level BPE tokenizer. One with an option that alters its work is refused."""
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ["dropout", "ignore_merges"]),
        *map(model.get, ["continuing_subword_prefix", "end_of_word_suffix"]),
        *[
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    # The format maps printable Latin-1 bytes to themselves, and the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, NUM_BYTE_TOKENS)]
    non_printable = sorted(set(range(NUM_BYTE_TOKENS)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(NUM_BYTE_TOKENS + index): byte for index, byte in enumerate(non_printable)
    }
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = [
        tuple(bytes(map(char_to_byte.get, part)) for part in pair) for pair in pairs
    ]
    tokens = [bytes([byte]) for byte in char_to_byte.values()] + [
        left + right for left, right in merges
    ]
    vocabulary = Vocabulary(tokens, [token["content"] for token in added_tokens])
    if [
        (tokens[left], tokens[right])
        for left, right in vocabulary.halves[NUM_BYTE_TOKENS:]
    ] != merges:
        raise ValueError(f"{path} lists merges that can never happen.")
    return vocabulary
