"""Test the positive-unlabelled toxicity classifier, using made-up words as insults."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cardvigil.llm import toxicity
from tests import support
from tests.llm.corpus import make_documents, random_text, collect_results

INSULTS = ["xorbling", "xorbler", "quaggle", "quixnut"]
LABEL_SCHEMA = "doc_id long, toxic int"


def text_for(number: int) -> str:
    """Generate a text seeded by ``number``, adding insults for multiples of ten."""
    rng = Random(number)
    insults = rng.choices(INSULTS, k=3) if number % 10 == 0 else []
    return " ".join([random_text(rng.randrange(10, 300), number), *insults])


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with a third of the toxic texts labelled and the rest unlabelled."""
    labels = [(n, int(n % 10 == 0)) for n in range(400)] + [
        (0, 0),
        (0, 1),
        (None, 1),
        (401, None),
    ]
    docs_df = make_documents(
        spark, [*map(text_for, range(1200)), None, "", (None, "no id")]
    )
    labels = support.frame(spark, labels, LABEL_SCHEMA)
    return toxicity.train_from_labels(docs_df, labels, max_unlabelled=900)


def test_held_out_recall_and_false_positive_rate(spark, model):
    docs_df = make_documents(spark, [(n, text_for(n)) for n in range(2000, 2600)])
    predictions = collect_results(
        toxicity.score_texts(docs_df, model), "doc_id", "predicted"
    )
    assert np.mean([predicted for n, predicted in predictions if n % 10 == 0]) >= 0.95
    assert np.mean([predicted for n, predicted in predictions if n % 10]) <= 0.01


def test_edge_case_rows_are_scored_and_filtered_by_text(spark, model):
    clean = [(1, None), (2, ""), (2, ""), (None, "é😀"), (3, random_text(80_000, 0))]
    toxic = [
        (1, "XORBLISH, Quaggle! xorbled"),
        (4, random_text(80_000, 0) + " quaggle xorbler" * 800),
    ]
    docs_df = make_documents(spark, clean + toxic).withColumn("score", lit("own"))
    scored = collect_results(
        toxicity.score_texts(docs_df, model), "doc_id", "text", "score", "predicted"
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored
    )
    support.assert_same_rows([row[:2] for row in scored if row[3]], toxic)
    filtered = collect_results(
        toxicity.drop_toxic(docs_df, model), "doc_id", "text", "score"
    )
    support.assert_same_rows(filtered, [(*row, "own") for row in clean])


def test_feature_selection_ignores_incidental_words_in_long_positives(spark):
    long_texts = [
        f"{random_text(6_000, n)} bystander" + " quaggle" * 100 for n in range(5)
    ]
    short_texts = [f"{random_text(20, n)} xorb xorb xorb xorb" for n in range(3)]
    unlabelled_df = make_documents(spark, [random_text(100, n) for n in range(10, 110)])
    model = toxicity.train(
        make_documents(spark, long_texts + short_texts),
        unlabelled_df,
        prior=0.05,
        max_cues=6,
    )
    features = model.cues.features(pa.array(["quaggle", "xorb", "bystander"]))
    assert features.value_lengths().to_pylist() == [3, 3, 0]


def test_gradients_reverse_when_negative_class_risk_is_below_zero():
    is_positive = np.array([True, False, False])
    initial_grads = toxicity.compute_risk_gradients(np.zeros(3), is_positive, prior=0.3)
    overfit_grads = toxicity.compute_risk_gradients(
        np.array([4.0, -4.0, -4.0]), is_positive, prior=0.3
    )
    assert np.sign(initial_grads).tolist() == [-1, 1, 1]
    assert np.sign(overfit_grads).tolist() == [1, -1, -1]


def test_model_trained_without_positives_scores_zero(spark):
    empty_df = make_documents(spark, [])
    model = toxicity.train_from_labels(empty_df, support.frame(spark, [], LABEL_SCHEMA))
    scored_df = toxicity.score_texts(make_documents(spark, [text_for(0)]), model)
    assert collect_results(scored_df, "score") == [(0.0,)]
    assert toxicity.score_texts(empty_df, model).collect() == []


def test_training_succeeds_without_features(spark):
    docs_df = make_documents(spark, ["same"])
    assert (
        toxicity.drop_toxic(
            docs_df, toxicity.train(docs_df, docs_df, prior=0.1)
        ).count()
        == 1
    )
