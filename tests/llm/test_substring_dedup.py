"""Tests for suffix sorting and substring deduplication against brute force."""

from __future__ import annotations

import multiprocessing
import os
import re
import tracemalloc
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from cardvigil.llm.induced_sort import sort_suffixes, unpack
from cardvigil.llm.spill import MemoryBudget
from cardvigil.llm.substring_dedup import remove_duplicate_substrings
from tests import support
from tests.llm import brute_force
from tests.llm.corpus import make_documents, random_text, collect_results


def to_symbols(text: bytes) -> np.ndarray:
    return np.append(np.frombuffer(text, np.uint8) + np.uint16(1), np.uint16(0))


def assert_matches_brute_force(
    spark, rows: list[tuple], min_length: int, **options
) -> DataFrame:
    deduped_df = remove_duplicate_substrings(
        make_documents(spark, rows), min_length, **options
    )
    actual = collect_results(deduped_df, "doc_id", "text", "removed", "kept_bytes")
    expected = brute_force.deduplicate_substrings(rows, min_length)
    support.assert_same_rows(
        [
            (doc_id, text, tuple(map(tuple, spans)), kept_bytes)
            for doc_id, text, spans, kept_bytes in actual
        ],
        [(*row, *expected[row]) for row in rows],
    )
    return deduped_df


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(st.text("ab\0", max_size=6), st.integers(1, 12)), max_size=8),
    st.sampled_from([1, 4, 1000]),
    st.sampled_from(
        [
            MemoryBudget(16, 3),
            MemoryBudget(200, 50),
            MemoryBudget(200, 400),
            MemoryBudget(),
        ]
    ),
)
def test_suffix_and_lcp_arrays_match_brute_force_across_memory_budgets(
    repeats, max_lcp, budget
):
    text = "".join(part * count for part, count in repeats).encode()
    entries = list(sort_suffixes(to_symbols(text), 257, max_lcp, budget))
    positions, lcps = unpack(np.concatenate(entries))
    suffixes = sorted((text[start:] for start in range(len(text) + 1)), reverse=True)
    assert positions.tolist() == [len(text) - len(suffix) for suffix in suffixes]
    expected_lcps = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert lcps.tolist() == np.minimum(expected_lcps, max_lcp).tolist()


def sort_and_measure(symbols: np.ndarray) -> tuple[int, int]:
    tracemalloc.start()
    count = sum(
        map(len, sort_suffixes(symbols, 257, 100, MemoryBudget(1 << 15, 1 << 11)))
    )
    return count, tracemalloc.get_traced_memory()[1]


def test_sort_peak_memory_is_below_suffix_array_size():
    symbols = to_symbols(random_text(160_000, 0, vocabulary=40).encode())
    with multiprocessing.get_context("spawn").Pool(1) as isolated_pool:
        count, peak_bytes = isolated_pool.apply(sort_and_measure, [symbols])
    assert count == len(symbols)
    assert peak_bytes < 8 * len(symbols) / 3


def test_handles_edge_case_rows_at_default_min_length(spark):
    passage = random_text(80, 1)
    long_text = random_text(40_000, 2)
    rows = [
        (5, f"{random_text(50, 3)} {passage} é日😀 {random_text(50, 4)}"),
        (3, f"{passage} {random_text(9, 5)} {passage}"),
        (4, passage[:99]),
        (6, passage[:100]),
        (7, None),
        (8, ""),
        *[(9, random_text(70, 6))] * 3,
        (10, "é" * 300),
        (11, long_text),
        (-1, long_text[50_000:90_000]),
        (None, random_text(70, 6)),
        (20, "x" * 60),
        (21, "x" * 60),
        (22, "x" * 100),
    ]
    assert_matches_brute_force(spark, rows, 100)


@pytest.mark.parametrize("length", [1, 12])
def test_handles_dense_repeats_with_skewed_anchors_and_disk_spill(spark, length):
    rng = Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in range(120)
    ]
    with support.settings(spark, support.NO_BROADCASTS):
        assert_matches_brute_force(
            spark, rows, length, budget=MemoryBudget(512, 256), max_anchor_passages=30
        )


def test_shard_count_scales_with_duplicate_text_size(spark):
    passages = [random_text(200, seed) for seed in range(6)]
    rows = list(enumerate(passages + [f"{passage} again" for passage in passages]))
    deduped_df = assert_matches_brute_force(
        spark, rows, 100, shard_bytes=len("".join(passages)) // 10
    )
    num_shards = re.search(
        r"hashpartitioning\(shard#\w+, (\d+)\)", support.get_physical_plan(deduped_df)
    )[1]
    assert int(num_shards) >= 10 > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_deduplicates_shared_passage_across_rows_with_same_id(spark):
    rows = [(1, random_text(40, 1) + "!"), (1, random_text(40, 1) + "?")]
    deduped_df = remove_duplicate_substrings(make_documents(spark, rows))
    kept_lengths = sorted(
        len(text) for (text,) in collect_results(deduped_df, "kept_bytes")
    )
    assert kept_lengths == [1, len(rows[0][1])]


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
