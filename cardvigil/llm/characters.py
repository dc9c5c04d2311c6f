"""Character classification and word hashing directly on UTF-8 bytes."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardvigil.llm.arrays import GOLDEN_GAMMA, to_binary_array, flatten_strings, mix64

OTHER, LETTER, NUMBER, WHITE = range(4)
# Code points with the Unicode White_Space property.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_character_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


@cache
def _build_code_point_classes() -> np.ndarray:
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero(is_character_start(data)), len(data))
    characters = to_binary_array(data, offsets).cast(pa.string())
    classes = np.full(len(code_points), OTHER, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(characters))] = LETTER
    classes[np.asarray(pc.utf8_is_numeric(characters))] = NUMBER
    classes[WHITE_SPACE] = WHITE
    return classes


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte belongs to. The input must be valid UTF-8."""
    class_lookup = _build_code_point_classes()
    classes = class_lookup.take(data)
    lead_positions = np.flatnonzero(data >= 0xC0)
    lengths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for length in (2, 3, 4):
        starts = lead_positions[lengths == length]
        code_points = data[starts].astype(np.int64) & (0x7F >> length)
        for offset in range(1, length):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        for offset in range(length):
            classes[starts + offset] = class_lookup[code_points]
    return classes


class Words:
    """The flattened, lowercased words of a batch of texts. ``offsets`` marks the text boundaries.

    Words are runs of letters and digits, or runs of non-whitespace if ``punctuated`` is set.
    """

    def __init__(self, texts: pa.Array, punctuated: bool = False) -> None:
        data, offsets = flatten_strings(pc.utf8_lower(texts))
        data = np.insert(data, offsets[1:], ord(" "))
        classes = classify_bytes(data)
        in_word = (
            classes != WHITE
            if punctuated
            else (classes == LETTER) | (classes == NUMBER)
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self._eight_bytes = np.ndarray(
            len(data), "<u8", np.pad(data, (0, 8)), strides=(1,)
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, using only its first ``max_bytes`` bytes if given."""
        lengths = np.minimum(self.lengths, max_bytes) if max_bytes else self.lengths
        hashes = mix64(
            self._eight_bytes[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        block_offsets = 8 * (
            np.arange(len(word_indices))
            - np.repeat(np.cumsum(extra_blocks) - extra_blocks, extra_blocks)
            + 1
        )
        blocks = self._eight_bytes[self.starts[word_indices] + block_offsets]
        blocks &= LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
        np.add.at(
            hashes,
            word_indices,
            mix64(blocks + block_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes
