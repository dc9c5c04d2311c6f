"""Tests for DartMinHash signatures and near-duplicate clustering against brute force."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cardvigil.llm import darts
from cardvigil.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_near_duplicate_classes,
)
from tests import support
from tests.llm import brute_force
from tests.llm.corpus import make_documents, random_text, collect_results


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_weighted_sets(*rows: np.ndarray) -> darts.WeightedSets:
    set_ids, elements = np.nonzero(rows)
    weights = np.array(rows)[set_ids, elements]
    return darts.WeightedSets(set_ids, darts.mix64(elements), weights, len(rows))


@pytest.mark.parametrize(
    "size, scale", [(3, 1), (200, 0.001), (200, 1), (40, 5000), (30_000, 2)]
)
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    left = scale * rng.exponential(size=size)
    right = left * rng.uniform(0.3, 1.7, size)
    signatures = darts.compute_signatures(make_weighted_sets(left, right), 2000)
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.04
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "two words", random_text(30, 1), random_text(3000, 2), "la " * 500]
    batch_signatures = darts.compute_signatures(
        darts.build_shingle_sets(pa.array(texts), 5), 125
    )
    for text, signature in zip(texts, batch_signatures):
        assert (
            darts.compute_signatures(darts.build_shingle_sets(pa.array([text]), 5), 125)
            == signature
        ).all()


def test_weighted_jaccard_matches_brute_force():
    texts = [random_text(400, seed, vocabulary=4) for seed in range(6)]
    shingle_sets = darts.build_shingle_sets(pa.array(texts), 5)
    bags = list(map(brute_force.shingles, texts))
    actual = darts.compute_weighted_jaccard(
        shingle_sets, SimilarityConfig().weigh, np.array([1, 4]), columns_at_once=16
    )
    expected = [
        (a & b).total() / (a | b).total() for a in (bags[1], bags[4]) for b in bags
    ]
    assert actual.ravel() == pytest.approx(expected)


def test_threshold_is_inclusive_and_repeated_boilerplate_does_not_match(spark):
    words = [f"w{i}" for i in range(105)]
    boilerplate = " all rights are reserved here" * 300
    texts = [" ".join(words[:84]), " ".join(words[:104]), " ".join(words[21:])]
    texts += [random_text(40, 1) + boilerplate, random_text(40, 2) + boilerplate]
    classes = sorted(
        collect_results(
            assign_near_duplicate_classes(make_documents(spark, texts)),
            "doc_id",
            "class_id",
        )
    )
    assert classes == [(0, 0), (1, 0), (2, 2), (3, 3), (4, 4)]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(tile_texts=5, tile_words=400)]
)
def test_classes_match_brute_force_for_groups_chains_and_shared_passages(
    spark, similarity
):
    rng = Random(0)
    passage = random_text(90, 1)
    chain = [random_text(150, 2)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    texts = [
        *chain,
        *[
            apply_random_edits(random_text(120, 3), rng.randrange(1, 4), rng)
            for _ in range(70)
        ],
        *[
            f"{passage} {random_text(rng.randrange(5, 40), seed)}"
            for seed in range(10, 70)
        ],
        *[random_text(60, 4)] * 40,
        *[random_text(80, seed) for seed in range(100, 120)],
    ]
    rng.shuffle(texts)
    expected = brute_force.near_duplicate_clusters(texts)
    assert 60 < len(set(expected)) < 150
    with support.settings(spark, support.NO_BROADCASTS):
        classes_df = assign_near_duplicate_classes(
            make_documents(spark, texts), similarity
        )
        assert sorted(collect_results(classes_df, "doc_id", "class_id")) == list(
            enumerate(expected)
        )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = random_text(50_000, 1)
    cases = [
        (4, None, 2),
        (2, "", 2),
        (3, " \n", 2),
        (5, "Two  words", 5),
        (6, "two words", 5),
        (7, "other words", 7),
        (7, "other words", 7),
        (7, random_text(30, 2), 7),
        (None, random_text(30, 3), None),
        (None, long_text, 9),
        (9, apply_random_edits(long_text, 200, Random(0)), 9),
    ]
    docs_df = make_documents(spark, [row[:2] for row in cases])
    actual = collect_results(
        assign_near_duplicate_classes(docs_df), "doc_id", "text", "class_id"
    )
    support.assert_same_rows(actual, cases)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    representatives = [cases[index][:2] for index in (1, 3, 5, 7, 8, 10)]
    support.assert_same_rows(
        collect_results(deduped_df, "doc_id", "text"), representatives
    )


def test_handles_empty_input(spark):
    assert assign_near_duplicate_classes(make_documents(spark, [])).collect() == []
