"""Extract the main content of web pages by classifying text blocks with a bidirectional LSTM.

The model reads a page's leaf blocks in order, encoded as tag paths and hashed words, so each block
is classified in the context of the whole page (Leonhardt et al., "Boilerplate Removal using a Neural
Sequence Labeling Model", 2020). No manual labels are needed: it trains on pages whose semantic
markup identifies the main content, and on synthetic pages with other layouts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from cardvigil.llm import html_blocks, lstm
from cardvigil.llm.documents import take_bounded_sample, project, sanitize_text
from cardvigil.llm.html_blocks import Block, block_vectors, leaf_blocks, path_bits
from cardvigil.llm.page_layouts import generate_synthetic_pages
from cardvigil.llm.workers import apply_model

MAX_TRAINING_PAGES = 300
MAX_TRAINING_PAGE_BYTES = 200_000
MAX_TRAINING_PAGE_BLOCKS = 150
SYNTHETIC_PAGE_COUNT = 1_500

ARTICLE_MASK = path_bits(["article", "main"])
BOILERPLATE_MASK = path_bits(html_blocks.BOILERPLATE_TERMS)


@dataclass(frozen=True)
class Extractor:
    labeller: lstm.SequenceLabeller

    def extract(self, sources: pa.Array) -> pa.Array:
        pages = list(map(leaf_blocks, sources.to_pylist()))
        vectors = block_vectors([block for blocks in pages for block in blocks])
        probs = iter(
            self.labeller.probabilities(vectors, np.array(list(map(len, pages))))
        )
        content = [
            [block.text for block in blocks if next(probs) >= 0.5] for blocks in pages
        ]
        return pa.array(map("\n\n".join, content), pa.string())


def labels_from_markup(blocks: Sequence[Block]) -> list[bool]:
    """Label blocks as content if inside ``article`` or ``main`` and outside boilerplate elements."""
    return [
        bool(block.path & ARTICLE_MASK) and not block.path & BOILERPLATE_MASK
        for block in blocks
    ]


def fit(examples: Sequence[tuple[Sequence[Block], Sequence[bool]]]) -> Extractor:
    """Train on one ``(blocks, labels)`` pair per page, where a true label marks main content."""
    examples = [(blocks, np.array(labels)) for blocks, labels in examples if blocks]
    vectors = block_vectors([block for blocks, _ in examples for block in blocks])
    end_offsets = np.cumsum([len(blocks) for blocks, _ in examples])
    labels = [labels for _, labels in examples]
    return Extractor(lstm.fit(list(zip(np.split(vectors, end_offsets), labels))))


def train(
    pages: DataFrame,
    html_column: str = "html",
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
    max_page_blocks: int = MAX_TRAINING_PAGE_BLOCKS,
) -> Extractor:
    """Train on synthetic pages and up to ``max_pages`` input pages labelled from their markup.

    The page size limits apply only to the training sample. ``pages`` may be empty.
    """
    sources = project(pages, html=sanitize_text(html_column))
    sample = take_bounded_sample(
        sources.where(octet_length("html") <= max_page_bytes), max_pages
    )
    examples = []
    for source in sorted(row.html for row in sample.collect()):
        blocks = leaf_blocks(source)
        if len(blocks) <= max_page_blocks and any(labels := labels_from_markup(blocks)):
            examples.append((blocks, labels))
    for source, main_text in generate_synthetic_pages(SYNTHETIC_PAGE_COUNT):
        blocks = leaf_blocks(source)
        examples.append((blocks, [block.text in main_text for block in blocks]))
    return fit(examples)


def extract_main_text(
    pages: DataFrame, extractor: Extractor, html_column: str = "html"
) -> DataFrame:
    """Append a ``text`` column with each full page's content blocks in order, joined by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles and
    comments are ignored. Null or empty pages, and pages without main content, produce an empty
    string. Malformed HTML is parsed on a best-effort basis. No shuffle is required.
    """
    text = apply_model(
        pages.sparkSession, extractor.extract, "string", sanitize_text(html_column)
    )
    return pages.withColumn("text", text)
