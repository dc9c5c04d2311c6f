"""Credential detection and redaction using only Spark SQL functions.

Three regexes match secrets in known formats. Any other long token is a secret if it is far more
likely under a Markov model of random strings than under one of ordinary identifiers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    isnotnull,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
)

from cardvigil.llm.documents import sanitize_text
from cardvigil.llm.randomness import CHARACTER_PATTERN, RandomnessModel
from cardvigil.llm.spans import let, find_matches, preceding_max_ends, replace_spans

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")
KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?i)({KEYWORD_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_STRING = "[0-9a-f]{16,}"
LONG_TOKEN = f"(?<!{CHARACTER_PATTERN}){CHARACTER_PATTERN}{{16,}}"
MIN_EVIDENCE = 12.0
MARKER = "[SECRET]"


def find_secret_spans(
    text: Column, model: RandomnessModel, min_evidence: float = MIN_EVIDENCE
) -> Column:
    """Find secrets in a non-null text as ``(start, end, kind)``, sorted by start, then ``KINDS``.

    An assignment's span covers the whole match, including the keyword. Spans of different kinds
    may overlap, but a random token contained in an earlier span is dropped.
    """

    def find_spans(
        kind: str, pattern: str, predicate: Callable[[Column], Column] | None = None
    ) -> Column:
        matches = find_matches(text, pattern)
        filtered_matches = (
            F.filter(matches, lambda match: predicate(match.value))
            if predicate
            else matches
        )
        return transform(
            filtered_matches,
            lambda match: _match_to_span(match, rank=lit(KINDS.index(kind))),
        )

    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_LENGTH
        )

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, max_end: Column) -> Column:
            return (span["rank"] != KINDS.index(RANDOM)) | (span.end > max_end)

        return let(
            preceding_max_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: should_keep(span, max_ends[i])
            ),
        )

    all_spans = concat(
        find_spans(ASSIGN, ASSIGNMENT_PATTERN, has_min_value_length),
        find_spans(ACCESS, ACCESS_KEY_PATTERN),
        find_spans(HEX, HEX_STRING),
        find_spans(
            RANDOM, LONG_TOKEN, lambda token: model.evidence(token) >= min_evidence
        ),
    )
    kinds = lit(list(KINDS))
    return transform(
        let(sort_array(all_spans), deduplicate_spans),
        lambda span: span.withField("kind", kinds[span["rank"]]).dropFields("rank"),
    )


def _match_to_span(match: Column, rank: Column) -> Column:
    return struct(
        match.start.alias("start"), rank.alias("rank"), match.end.alias("end")
    )


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column by applying ``find_secret_spans`` to each text, without truncation.

    Null and empty texts get an empty array. Rows are scanned independently, with no shuffle.
    """
    spans = let(sanitize_text(text_column), lambda text: find_secret_spans(text, model))
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_column: str = "text",
    marker: str = MARKER,
) -> DataFrame:
    """Replace each secret with ``marker``. Null texts and other columns are unchanged."""

    def redact(text: Column) -> Column:
        return let(
            find_secret_spans(text, model),
            lambda spans: replace_spans(text, spans, marker),
        )

    redacted_text = when(
        isnotnull(text_column), let(sanitize_text(text_column), redact)
    )
    return docs.withColumn(text_column, redacted_text)
