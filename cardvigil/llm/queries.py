"""Corpus operators with their production settings, each as a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``pages``. Vocabularies are read from the directory set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from cardvigil.llm import bpe, html_extraction, randomness, secret_scan, spans, toxicity
from cardvigil.llm.decontamination import LEAK_COLUMNS, flag_contaminated
from cardvigil.llm.documents import sanitize_text
from cardvigil.llm.embedding_dedup import cluster_vectors
from cardvigil.llm.near_dedup import assign_near_duplicate_classes
from cardvigil.llm.substring_dedup import remove_duplicate_substrings
from cardvigil.llm.token_counts import count_tokens
from cardvigil.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from cardvigil.llm.vocabulary import Vocabulary, read_ranks, read_tokenizer_json

CONTEXT_TOKENS = 512
URL_RULES = [
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_training_vocabulary() -> Vocabulary:
    return read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def held_out() -> Column:
    """Return whether a document is in the 20% holdout split excluded from all training."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_from_labels(
        docs.where(~held_out()), labels.where(~held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_texts(docs, train_toxicity_model(docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.9."""
    clustered = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of pattern-matched spans."""
    docs = read_table(spark, data_dir, "documents")
    model = randomness.train(randomness.generate_labelled_samples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    *pattern_kinds, model_kind = secret_scan.KINDS
    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *map(count_secrets, pattern_kinds),
        sha2(spans.format_spans(filter_by_kind(*pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        spans.format_spans(col("secrets")).alias("spans"),
        count_secrets(model_kind),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte duplicates and return each document's removal counts and output digest."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    vocabulary = read_tokenizer_json(get_tokenizer_path("byte_bpe_50k.json"))
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    vocabulary = load_training_vocabulary()
    ids = col("token_ids")
    return bpe.encode_texts(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2(bpe.decode_ids(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, and the item it overlaps most."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", *LEAK_COLUMNS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is the class representative."""
    clustered = assign_near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clustered.selectExpr("doc_id", "class_id", "doc_id <=> class_id AS kept")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_table(spark, data_dir, "pages")
    extracted = html_extraction.extract_main_text(pages, html_extraction.train(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, and the matching rule."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")
