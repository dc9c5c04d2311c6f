"""Tests for the corpus queries and pipeline on the smallest dataset plus injected test rows.

The injected credential is fake.
"""

from __future__ import annotations

import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, when
from tokenizers import Tokenizer

import corpus_pipeline
from cardvigil.llm import queries, queries_sql
from cardvigil.storage.scratch import pin
from tests import support
from tests.llm import brute_force
from tests.llm.corpus import random_text, collect_results, with_conflicting_columns

QUERIES = [
    corpus_pipeline.run,
    queries.near_duplicates,
    queries.embedding_components,
    queries.toxicity_scores,
    queries.secret_findings,
    queries.repeated_substrings,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.benchmark_leaks,
    queries.main_texts,
    queries.url_verdicts,
]
CLEAN, NEAR_COPY, LEAK, SECRET, NULL, EMPTY = range(5000, 5006)


@pytest.fixture(scope="module")
def tables() -> dict[str, pa.Table]:
    def load_table(name: str, *extra_rows: dict) -> pa.Table:
        table = pq.read_table(f"{support.data_dir('sf0.01')}/{name}.parquet")
        return pa.concat_tables(
            [table, pa.Table.from_pylist(list(extra_rows), table.schema)]
        )

    item = load_table("benchmark")["text"][0]
    vector = load_table("embeddings")["embedding"][0].as_py()
    injected = {
        CLEAN: random_text(200, 1),
        NEAR_COPY: f"{random_text(200, 1)} and more",
        LEAK: f"{random_text(50, 2)} {item} {random_text(50, 3)}",
        SECRET: f"{random_text(50, 4)} password=made-up-for-a-test",
        NULL: None,
        EMPTY: "",
    }
    vectors = [
        vector,
        [0.3, *vector[1:]],
        None,
        [0.0] * len(vector),
        [None, *vector[1:]],
    ]
    rows = [
        {"doc_id": i, "text": text, "n_chars": len(text or "")}
        for i, text in injected.items()
    ]
    return {
        "documents": load_table("documents", *rows),
        "embeddings": load_table(
            "embeddings",
            *[{"vec_id": -i, "embedding": v} for i, v in enumerate(vectors, start=1)],
        ),
        "pages": load_table("pages", {"page_id": -1}),
        **{name: load_table(name) for name in ("labels", "benchmark")},
    }


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(tmp_path_factory, tables) -> str:
    return write_tables(tmp_path_factory.mktemp("corpus"), tables)


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in tables["documents"].to_pylist()}


@pytest.fixture(scope="module")
def result_of(spark, folder):
    """Run all queries concurrently to save time and return a result lookup function."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            q: pool.submit(lambda query: query(spark, folder).toArrow(), q)
            for q in QUERIES
        }
    return lambda query: futures[query].result()


def collect_rows_by_id(table: pa.Table, schema: str) -> dict[int, tuple]:
    """Assert that the leading columns match ``schema`` and return their values keyed by id."""
    selected = table.select(range(schema.count(",") + 1))
    assert (
        ", ".join(f"{field.name} {field.type}" for field in selected.schema) == schema
    )
    rows = {key: tuple(values) for key, *values in zip(*selected.to_pydict().values())}
    assert len(rows) == len(table)
    return rows


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


@pytest.mark.parametrize(
    "query, table, statement",
    [
        (queries.url_verdicts, "pages", queries_sql.URL_VERDICTS_SQL),
        (
            queries.embedding_components,
            "embeddings",
            queries_sql.EMBEDDING_COMPONENTS_SQL,
        ),
    ],
    ids=["urls", "embeddings"],
)
def test_result_matches_reference_sql(result_of, tables, query, table, statement):
    connection = duckdb.connect().register(table, tables[table])
    assert support.assert_matches_sql(result_of(query), connection, statement) == len(
        tables[table]
    )


def test_toxicity_scores(result_of, texts):
    schema = "doc_id int64, held_out bool, score double, predicted int32"
    scores = collect_rows_by_id(result_of(queries.toxicity_scores), schema)
    assert scores.keys() == texts.keys()
    for doc_id, (held_out, score, predicted) in scores.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


def test_predicts_holdout_labels_without_training_on_them(spark, tmp_path):
    data_dir = support.data_dir("sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    flipped_label = when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scores_df = (
        queries.toxicity_scores(spark, str(tmp_path))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(scores_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.01


def test_secret_findings(result_of, texts):
    def summarise_secrets(text: str) -> tuple:
        spans = brute_force.secret_spans(text)
        serialised = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        return *[
            serialised.count(kind) for kind in ("assign", "access", "hex")
        ], digest(serialised)

    schema = (
        "doc_id int64, n_assign int64, n_access int64, n_hex int64, base_sha256 string"
    )
    expected = {doc_id: summarise_secrets(text) for doc_id, text in texts.items()}
    assert collect_rows_by_id(result_of(queries.secret_findings), schema) == expected


def test_repeated_substrings(result_of, texts):
    deduped = brute_force.deduplicate_substrings(list(texts.items()), 100)
    expected = {
        doc_id: (size, size - len(kept_bytes), len(spans), digest(kept_bytes))
        for (doc_id, text), (spans, kept_bytes) in deduped.items()
        for size in [len(text.encode())]
    }
    schema = "doc_id int64, n_bytes int64, n_removed int64, n_spans int64, kept_sha256 string"
    assert (
        collect_rows_by_id(result_of(queries.repeated_substrings), schema) == expected
    )


def test_token_counts_and_round_trip(result_of, texts):
    tokenizer = Tokenizer.from_file(
        str(queries.get_tokenizer_path("byte_bpe_50k.json"))
    )
    schema = "doc_id int64, n_bytes int64, n_tokens int64, over_limit bool"
    counts = collect_rows_by_id(result_of(queries.token_counts), schema)
    schema = "doc_id int64, n_tokens int64, ids_sha256 string, decoded_sha256 string"
    digests = collect_rows_by_id(result_of(queries.bpe_round_trip), schema)
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text).ids
        assert counts[doc_id] == (len(text.encode()), len(ids), len(ids) > 512)
        assert digests[doc_id] == (
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(text),
        )


def test_benchmark_leaks(result_of, tables, texts):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(map(normalise, tables["benchmark"]["text"].to_pylist()))
    expected = {
        i: (any(map(normalise(text).__contains__, items)),) for i, text in texts.items()
    }
    actual = collect_rows_by_id(
        result_of(queries.benchmark_leaks), "doc_id int64, contaminated bool"
    )
    assert actual == expected and actual[LEAK] == (True,)


def test_near_duplicates(result_of, texts):
    ids = sorted(texts)
    classes = brute_force.near_duplicate_clusters([texts[doc_id] for doc_id in ids])
    expected = {
        doc_id: (ids[root], ids[root] == doc_id) for doc_id, root in zip(ids, classes)
    }
    schema = "doc_id int64, class_id int64, kept bool"
    assert collect_rows_by_id(result_of(queries.near_duplicates), schema) == expected


def test_main_texts(result_of, tables):
    def extract_article_text(source: str | None) -> str:
        article_html = (
            (source or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = [
            re.sub("<[^>]*>", "", block) for block in re.split("<p>|<h1>", article_html)
        ]
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = {
        page["page_id"]: (page["url"], text, len(text))
        for page in tables["pages"].to_pylist()
        for text in [extract_article_text(page["html"])]
    }
    schema = "page_id int64, url string, text string, n_chars int64"
    assert collect_rows_by_id(result_of(queries.main_texts), schema) == expected


def test_pipeline_applies_every_stage(result_of, texts):
    def get_flagged_ids(query, column: str) -> set[int]:
        return {row["doc_id"] for row in result_of(query).to_pylist() if row[column]}

    non_toxic_ids = sorted(
        texts.keys() - get_flagged_ids(queries.toxicity_scores, "predicted")
    )
    deduped_ids = {
        non_toxic_ids[root]
        for root in brute_force.near_duplicate_clusters(
            [texts[i] for i in non_toxic_ids]
        )
    }
    output = {row["doc_id"]: row for row in result_of(corpus_pipeline.run).to_pylist()}
    assert output.keys() == deduped_ids - get_flagged_ids(
        queries.benchmark_leaks, "contaminated"
    )
    assert len(texts) > len(non_toxic_ids) > len(deduped_ids) > len(output)
    assert output[CLEAN]["text"] == texts[CLEAN]
    assert output[SECRET]["text"] == f"{random_text(50, 4)} [SECRET]"
    assert output[SECRET]["n_chars"] == len(output[SECRET]["text"])
    assert output[NULL]["token_ids"] == []
    assert all(row["round_trips"] for row in output.values())


def test_stages_handle_edge_case_rows_and_extra_columns(spark, tables, folder):
    rows = [(1, random_text(40_000, 1))] * 2 + [
        (1, random_text(30, 2)),
        (None, random_text(30, 3)),
        (2, None),
    ]
    table = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*rows, (None, None), (3, "")]
    ]
    table = pa.Table.from_pylist(table, tables["documents"].schema)
    docs_df = with_conflicting_columns(spark.createDataFrame(table))
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = pin(stage(spark, docs_df, folder))
    support.assert_same_rows(collect_results(docs_df, "doc_id", "text"), rows[1:])


def test_pipeline_handles_empty_tables(spark, tables, tmp_path):
    data_dir = write_tables(
        tmp_path, {name: table[:0] for name, table in tables.items()}
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
