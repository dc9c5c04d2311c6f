"""Test token counting and BPE encoding against the tokenizers and tiktoken libraries."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cardvigil.llm import transducer
from cardvigil.llm.arrays import flatten_strings
from cardvigil.llm.bpe import EncodedText, Encoder, decode_ids, encode_texts
from cardvigil.llm.queries import get_tokenizer_path
from cardvigil.llm.splitter import SPLIT_PATTERN, piece_start_mask
from cardvigil.llm.token_counts import TokenCounter, count_tokens
from cardvigil.llm.vocabulary import Vocabulary, read_ranks, read_tokenizer_json
from tests.llm.corpus import make_documents, random_text, collect_results
from tests.support import get_physical_plan

FRAGMENTS = [
    *"  ''\n\t \u3000strevmldaé1²!=日😀\x00\x1c",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|end",
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
LONG_TEXTS = ["a" * 40_001, "=" * 9_003, " " * 999 + "x", random_text(60_000, 1)]
EDGE_CASE_TEXTS = [None, "", " ", "same", "same", *LONG_TEXTS]


def tiktoken_for(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken_for(ranks).encode_ordinary


@pytest.fixture(scope="module")
def merges():
    return read_tokenizer_json(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def expected_count():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@settings(deadline=None, max_examples=40)
@given(st.lists(tricky_texts, min_size=1))
def test_piece_boundaries_match_split_pattern(texts):
    pieces = [piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)]
    lengths = [len(piece.encode()) for piece in pieces]
    starts = np.flatnonzero(piece_start_mask(*flatten_strings(pa.array(texts))))
    assert starts.tolist() == np.cumsum([0, *lengths])[:-1].tolist()


@settings(deadline=None, max_examples=40)
@given(st.lists(tricky_texts | st.text(), min_size=1))
def test_ids_and_counts_match_reference_libraries(
    ranks, merges, expected_ids, expected_count, texts
):
    assert Encoder(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )
    counts = TokenCounter(merges).count(pa.array(texts))
    assert counts.to_pylist() == list(map(expected_count, texts))


def test_multilingual_encoding_matches_tiktoken():
    vocabulary = read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    texts = ["Привет, мир! こんにちは世界 Grüße aus Köln", random_text(500, 2)]
    expected = tiktoken_for(vocabulary).encode_ordinary_batch(texts)
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == expected


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="plain byte-level"):
        read_tokenizer_json(get_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="not a merge"):
        Vocabulary([*[bytes([byte]) for byte in range(256)], b"abc"])


def test_transducer_scan_is_exact_when_states_never_converge(monkeypatch):
    monkeypatch.setattr(transducer, "CHUNKS_AT_ONCE", 9)
    machine = transducer.Transducer(
        0, lambda state, symbol: ((state + symbol) % 7, state), 3
    )
    symbols = np.random.default_rng(0).integers(0, 5, 5000, np.int16)
    expected = np.append(0, np.cumsum(symbols) % 7)[:-1]
    result = machine.run(symbols)
    assert result.outputs.ravel()[:5000].tolist() == expected.tolist()
    assert (
        result.totals_through(np.arange(5000)).tolist() == np.cumsum(expected).tolist()
    )


def test_incremental_encoding_is_exact_and_local(ranks, expected_ids):
    rng = Random(0)
    encoded = EncodedText(ranks, random_text(1500, 3))
    for _ in range(60):
        start = rng.randrange(len(encoded.text))
        new_text = "".join(rng.choices(FRAGMENTS, k=3))
        num_reencoded = encoded.replace(
            start, start + rng.randrange(9), new_text[: rng.randrange(9)]
        )
        assert num_reencoded < 300 and encoded.append(new_text) < 60
        assert encoded.ids == expected_ids(encoded.text)


def test_edit_reencodes_all_affected_tokens(ranks, expected_ids):
    encoded = EncodedText(ranks, "x " + "a" * 1001)
    encoded.replace(3, 4, "b")
    assert encoded.ids == expected_ids("x ab" + "a" * 999)
    encoded.replace(0, 2000, "")
    assert encoded.ids == []


def test_count_tokens_handles_edge_cases(spark, merges, expected_count):
    counts_df = count_tokens(
        make_documents(spark, EDGE_CASE_TEXTS).withColumn("n_tokens", lit("old")),
        merges,
    )
    expected = [
        (doc_id, expected_count(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert sorted(collect_results(counts_df, "doc_id", "n_tokens")) == expected
    assert (
        get_physical_plan(counts_df.where("n_tokens > 5")).count("ArrowEvalPython") == 1
    )


def test_encoding_round_trips_edge_cases(spark, ranks, expected_ids):
    encoded_df = encode_texts(make_documents(spark, EDGE_CASE_TEXTS), ranks)
    decoded_df = encoded_df.withColumn("decoded", decode_ids("token_ids", ranks))
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        (doc_id, expected_ids(text), text.encode()) for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(collect_results(decoded_df, "doc_id", "token_ids", "decoded"))
        == expected
    )


def test_decode_skips_unknown_ids(spark, ranks):
    ids = lit([ranks.tokens.index(b"a"), None, -1, len(ranks.tokens)])
    assert spark.range(1).select(decode_ids(ids, ranks)).first()[0] == b"a"


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        encode_texts(count_tokens(make_documents(spark, []), ranks), ranks).collect()
        == []
    )
