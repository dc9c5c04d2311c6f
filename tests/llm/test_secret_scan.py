"""Tests for secret scanning and redaction. All credentials in this file are fake."""

from __future__ import annotations

import re
import string
from random import Random

import pytest
from pyspark.sql.functions import lit

from cardvigil.llm import randomness
from cardvigil.llm.secret_scan import redact_secrets, scan_secrets
from tests import support
from tests.llm import brute_force
from tests.llm.corpus import make_documents, random_text, collect_results


@pytest.fixture(scope="module")
def model(spark):
    return randomness.train(
        randomness.generate_labelled_samples(
            make_documents(spark, [random_text(4000, 0)])
        )
    )


def scan_texts(spark, model, texts) -> list[list[tuple]]:
    rows = sorted(
        collect_results(
            scan_secrets(make_documents(spark, texts), model), "doc_id", "secrets"
        )
    )
    return [list(map(tuple, spans)) for _, spans in rows]


def test_pattern_spans_match_reference_regexes(spark, model):
    rng = Random(0)
    parts = ["ToKen", "api_key", "ſecret", "passwd", "AKIA", "0123abcd", "ZZ99ZZ9"]
    parts += "=\"' :=\né😀."
    texts = [None, "", *["".join(rng.choices(parts, k=120)) for _ in range(400)]]
    texts += [texts[-1], "😀 0123456789abcdef," * 20_000, "a" * 300_000]
    expected = list(map(brute_force.secret_spans, texts))
    assert {kind for spans in expected for *_, kind in spans} == {
        "assign",
        "access",
        "hex",
    }
    actual = scan_texts(spark, model, texts)
    assert [
        [span for span in spans if span[2] != "random"] for spans in actual
    ] == expected


def test_detects_random_tokens_and_ignores_identifiers(spark, model):
    rng = Random(1)
    base62 = string.ascii_letters + string.digits
    base32 = string.ascii_uppercase + "234567"
    alphabets = [base62, base32, "0123456789ABCDEF"]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    actual = scan_texts(spark, model, [f"é {key}." for key in keys])
    assert actual.count([(2, 34, "random")]) >= 0.97 * len(keys)
    non_secrets = """
        getElementsByClassName AbstractSingletonProxyFactoryBean MAXIMUM_RECURSION_DEPTH
        internationalization Donaudampfschifffahrtsgesellschaft quarterly_report_2023_final
        usr/local/share/applications state-of-the-art-performance
        4111-2222-3333-4444 INCOMPREHENSIBILITIES
        XMLHttpRequestUpload convertUtf8ToBase64String ================ 2024-03-30-release-notes
    """
    assert scan_texts(
        spark, model, [non_secrets, random_text(3000, 9).replace("a ", "a")]
    ) == [[], []]


def test_model_scores_reflect_training_labels(spark):
    rows = [
        ("abab" * 50, True),
        ("aabb" * 50, False),
        (None, True),
        ("abab", None),
        ("é", True),
    ]
    model = randomness.train(
        support.frame(spark, rows, "sample string, random boolean")
    )
    score_cols = [model.evidence(lit(token)) for token in ("ababab", "aaabbb")]
    scores = spark.range(1).select(*score_cols).first()
    assert scores[0] > 0 > scores[1]


def test_redaction_replaces_overlapping_spans_once(spark, model):
    key = "0123456789abcdef" * 2
    cases = [
        (f'😀 token = "{key}" end', '😀 [SECRET]" end'),
        (f"{key}\ufeffé {key}", "[SECRET]\ufeffé [SECRET]"),
        (f"é {key}," * 2000, "é [SECRET]," * 2000),
        *[(text, text) for text in (None, "", "token = short", "token = short")],
    ]
    docs_df = make_documents(spark, [text for text, _ in cases])
    redacted_df = redact_secrets(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert sorted(collect_results(redacted_df, "doc_id", "text")) == list(
        enumerate(expected for _, expected in cases)
    )
    assert not re.search("Python|Pandas|Arrow", support.get_physical_plan(redacted_df))


def test_training_and_scanning_handle_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert (
        scan_secrets(
            empty_df, randomness.train(randomness.generate_labelled_samples(empty_df))
        ).collect()
        == []
    )
