"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

A finite-state transducer finds the matches of ``SPLIT_PATTERN`` without backtracking: where the
pattern needs lookahead, the transducer reports a piece's start one character late.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from cardvigil.llm.characters import (
    LETTER,
    NUMBER,
    OTHER,
    WHITE,
    classify_bytes,
    is_character_start,
)
from cardvigil.llm.transducer import Transducer

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# A symbol is a character's class, plus four times its code if it is a literal in the pattern.
CONTRACTION_BYTE_CODES = np.array(
    [4 * code * (chr(code) in " ".join(CONTRACTIONS)) for code in range(256)], "i2"
)
END_OF_TEXT = 512
RUN_STATES = {LETTER: "letters", NUMBER: "digits", OTHER: "marks"}
STARTS_HERE, STARTED_BEFORE = 1, 2

# Added to a byte that starts a piece.
PIECE_START_FLAG = 256


def _step(state: str, symbol: int) -> tuple[str, int]:
    """Return the next state and output. A state is a piece type or a contraction prefix."""
    code, char_class = divmod(symbol, 4)
    character = chr(code)
    if state.startswith("'"):
        if state + character in CONTRACTIONS:
            return "closed", 0
        if any(
            contraction.startswith(state + character) for contraction in CONTRACTIONS
        ):
            return state + character, 0
        if state == "'":
            return _step("marks", symbol)
        next_state, output = _step("letters", symbol)
        return next_state, output | STARTED_BEFORE
    if symbol == END_OF_TEXT:
        return "closed", 0
    if char_class == WHITE:
        output = 0 if state in ("space", "white") else STARTS_HERE
        return "space" if character == " " else "white", output
    if state == "space":
        return RUN_STATES[char_class], STARTED_BEFORE
    if state == RUN_STATES[char_class]:
        return state, 0
    output = STARTS_HERE | STARTED_BEFORE if state == "white" else STARTS_HERE
    return "'" if character == "'" else RUN_STATES[char_class], output


@cache
def _machine() -> Transducer:
    return Transducer("closed", _step)


def piece_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a piece in concatenated UTF-8 texts."""
    is_lead_byte = np.insert(is_character_start(data), offsets[1:], True)
    symbols = np.insert(
        CONTRACTION_BYTE_CODES.take(data) + classify_bytes(data),
        offsets[1:],
        END_OF_TEXT,
    )[is_lead_byte]
    outputs = _machine().run(symbols).outputs.ravel()
    start_flags = (
        outputs[: len(symbols)] & STARTS_HERE
        | outputs[1 : len(symbols) + 1] & STARTED_BEFORE
    )
    is_start = np.zeros(len(is_lead_byte), bool)
    is_start[is_lead_byte] = start_flags != 0
    return np.delete(is_start, offsets[1:] + np.arange(len(offsets) - 1))


def mark_piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bytes with ``PIECE_START_FLAG`` added to each one that starts a piece."""
    return data + piece_start_mask(data, offsets) * np.int16(PIECE_START_FLAG)
