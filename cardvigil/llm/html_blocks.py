"""Split HTML pages into leaf text blocks and encode each block as a feature vector."""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardvigil.llm.characters import Words

HEADINGS = "h1 h2 h3 h4 h5 h6".split()
# Elements that delimit a text block.
BLOCK_TAGS = frozenset(HEADINGS) | frozenset("""
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form head header hr html legend li main menu nav ol option p pre
    section select summary table tbody td tfoot th thead tr ul
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that a start tag implicitly closes, in addition to <p> and <head>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "option": {"option"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
}

# A path is a set of terms: tag names, plus dot-prefixed words from class, id and role attributes.
CONTENT_TERMS = "article main .article .main .content .post .entry .story".split()
BOILERPLATE_TERMS = """
    nav menu aside footer form button select label dialog .hidden .nav .navbar .navigation .menu
    .breadcrumb .breadcrumbs .pagination .masthead .topbar .footer .contentinfo .copyright .sidebar
    .side .aside .complementary .widget .related .share .social .notice .cookie .cookies .consent
    .alert .banner .popup .modal .ad .ads .advert .advertisement .promo .sponsor .sponsored .form
    .search .login .newsletter .subscribe .comment .comments .reply .replies .discussion
""".split()
HEADER_TERMS = ["header", ".header"]
TERMS = sorted({*BLOCK_TAGS, *CONTENT_TERMS, *BOILERPLATE_TERMS, *HEADER_TERMS, "a"})
TERM_INDEX = {term: index for index, term in enumerate(TERMS)}
# Out-of-vocabulary terms are hashed into the remaining bit positions.
PATH_WIDTH = 144
WORD_WIDTH = 32
FEATURE_WIDTH = PATH_WIDTH + WORD_WIDTH + 3

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])"
    rf"{_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1[^>]*+>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile("&#([0-9]{9,})")


class Block(NamedTuple):
    """A text block. ``path`` is a bitmask of terms from the elements enclosing all of its text."""

    text: str
    path: int
    link_share: float


def path_bits(terms: Iterable[str]) -> int:
    n_buckets = PATH_WIDTH - len(TERMS)
    positions = {
        TERM_INDEX.get(t, len(TERMS) + zlib.crc32(t.encode()) % n_buckets)
        for t in terms
    }
    return sum(1 << position for position in positions)


LINK_MASK = path_bits(["a"])


@lru_cache(4096)
def _element_bits(tag: str, attributes: str) -> int:
    terms = [tag]
    # Skip page-level classes and modifiers like "has-sidebar", which describe descendants.
    for name, value in (
        [] if tag in ("html", "body") else _ATTRIBUTE.findall(attributes)
    ):
        name, values = name.lower(), value.strip("\"'").split()
        if name in ("class", "id", "role"):
            filtered = " ".join(
                v for v in values if not v.startswith(("has-", "no-", "with-"))
            )
            terms += [f".{word.lower()}" for word in _NAME_WORD.findall(filtered)]
        elif name == "hidden" or name == "style" and "display:none" in "".join(values):
            terms.append(".hidden")
    return path_bits(terms)


def _decode_character_references(text: str) -> str:
    """Decode character references, truncating long numbers to stay under Python's digit limit."""
    return html.unescape(
        _OVERLONG_REFERENCE.sub(lambda m: f"&#0{m[1].lstrip('0')[:8]}", text)
    )


class _PageParser:
    """Tracks open elements and accumulates text blocks. Tolerates malformed HTML like a browser."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [("", 0, 0)]  # tag, path, and depth of the nearest block element
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts, self._path, self._linked = [], -1, 0

    def text(self, text: str) -> None:
        self._parts.append(_decode_character_references(text) if "&" in text else text)
        if not text.isspace():
            path = self._open[-1][1]
            self._path &= path
            self._linked += len(text) if path & LINK_MASK else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, self._path, min(self._linked / len(text), 1.0))
                )
            self._parts, self._path, self._linked = [], -1, 0

    def start(self, tag: str, attributes: str) -> None:
        if is_block := tag in BLOCK_TAGS:
            self.end_block()
            tags_to_close = {"p", "head", *IMPLIED_END_TAGS.get(tag, ())}
            while self._open[depth := self._open[-1][2]][0] in tags_to_close:
                self._close_from(depth)
        if tag == "br":
            self.text(" ")
        elif tag not in VOID_TAGS:
            (_, path, block_depth), depth = self._open[-1], len(self._open)
            self._depths[tag].append(depth)
            path |= _element_bits(tag, attributes)
            self._open.append((tag, path, depth if is_block else block_depth))

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if (depths := self._depths[tag]) and (
            tag in BLOCK_TAGS or depths[-1] > self._open[-1][2]
        ):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()


def leaf_blocks(source: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _PageParser()
    tokens = _MARKUP.split(source)
    if tokens[0]:
        parser.text(tokens[0])
    for closing, tag, attributes, text in zip(
        *[tokens[offset::5] for offset in range(2, 6)]
    ):
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.blocks


def block_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """Encode each block's path, hashed word counts, length, link density and final punctuation."""
    paths = b"".join(block.path.to_bytes(PATH_WIDTH // 8, "little") for block in blocks)
    words = Words(pa.array([block.text for block in blocks], pa.string()))
    buckets = words.owners * WORD_WIDTH + (words.hashes() % np.uint64(WORD_WIDTH)).view(
        np.int64
    )
    counts = np.bincount(buckets, minlength=len(blocks) * WORD_WIDTH).reshape(
        -1, WORD_WIDTH
    )
    vectors = np.empty((len(blocks), FEATURE_WIDTH), np.float32)
    vectors[:, :PATH_WIDTH] = np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(
        -1, PATH_WIDTH
    )
    vectors[:, PATH_WIDTH:-3] = counts / (words.counts[:, None] + 4)
    vectors[:, -3] = np.minimum(np.log1p(words.counts), 5) / 2.5
    vectors[:, -2] = [block.link_share for block in blocks]
    vectors[:, -1] = [block.text[-1] in ".!?。" for block in blocks]
    return vectors
