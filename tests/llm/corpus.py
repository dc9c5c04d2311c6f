"""Helpers for building small synthetic corpora and edge cases that every operator must handle."""

from __future__ import annotations

import string
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that the operators also use for their own intermediate columns.
CONFLICTING_COLUMNS = """
    id fingerprint digest node root bucket weight count start windows anchor shard hash words
    template offset vector cell block links confirmed random sample _salt
""".split()


def random_text(num_words: int, seed: int, vocabulary: int = 3000) -> str:
    """Generate synthetic lowercase words, deterministically for a given seed."""
    rng = Random(seed)
    return " ".join(_word(int(vocabulary ** rng.random())) for _ in range(num_words))


def _word(word_id: int) -> str:
    consonants = [
        letter for letter in string.ascii_lowercase if letter not in "aeiouqx"
    ]
    rest, syllable_id = divmod(word_id, len(consonants) * 5)
    return (
        consonants[syllable_id // 5]
        + "aeiou"[syllable_id % 5]
        + (_word(rest) if rest else "")
    )


def make_documents(
    spark: SparkSession, rows: Sequence[tuple] | Sequence[str | None]
) -> DataFrame:
    """Build documents from ``(id, text)`` rows or auto-numbered texts, plus conflicting columns."""
    records = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        frame(spark, records, DOCUMENT_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples, asserting that the conflicting columns are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [tuple(row[name] for name in columns) for row in rows]
