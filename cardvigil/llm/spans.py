"""Column expressions for text spans: arrays of ``(start, end, kind)`` with code point offsets.

None of them rescans the text for each span, so very long texts with many spans stay cheap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

SCAN_BLOCK = 512
BYTES_PER_POINT = 4
BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once, which Spark doesn't ensure in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an integer array with a leading 0. Uses blocks to limit copying."""

    def scan_block(acc: Column, block_start: Column) -> Column:
        block = aggregate(
            F.slice(values, block_start + 1, SCAN_BLOCK),
            array(element_at(acc, -1)),
            lambda block_acc, value: concat(
                block_acc, array(combine(element_at(block_acc, -1), value))
            ),
        )
        return concat(acc, F.slice(block, 2, SCAN_BLOCK))

    block_starts = sequence(lit(0), size(values), lit(SCAN_BLOCK))
    return aggregate(block_starts, array(lit(0)), scan_block)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of a pattern as ``(start, end, value)``."""

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern)).otherwise(array())
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )

        def build_span(value: Column, end: Column) -> Column:
            start = end - F.length(value)
            return struct(start.alias("start"), end.alias("end"), value.alias("value"))

        return let(
            let(
                segment_lengths,
                lambda lengths: running(lengths, lambda acc, length: acc + length),
            ),
            lambda ends: transform(
                values, lambda value, i: build_span(value, ends[i + 1])
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def preceding_max_ends(spans: Column) -> Column:
    """For spans sorted by start, return the maximum end before each, then the overall maximum."""
    return let(spans["end"], lambda ends: running(ends, greatest))


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each group of overlapping spans with ``marker``. Spans must be sorted by start."""

    def decode_slice(utf32_bytes: Column, start: Column, end: Column) -> Column:
        segment = substring(
            utf32_bytes, BYTES_PER_POINT * start + 1, BYTES_PER_POINT * (end - start)
        )
        return when(
            end >= start, decode(concat(lit(BYTE_ORDER_MARK), segment), "UTF-32")
        )

    def join_gaps(utf32_bytes: Column) -> Column:
        def extract_gap(start: Column, i: Column) -> Column:
            return decode_slice(
                utf32_bytes, start, coalesce(get(spans, i)["start"], F.length(text))
            )

        return array_join(transform(preceding_max_ends(spans), extract_gap), marker)

    return when(size(spans) > 0, let(encode(text, "UTF-32"), join_gaps)).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")
