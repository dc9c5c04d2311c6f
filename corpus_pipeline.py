"""A five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. ``sf_dir``
holds the tables ``documents``, ``labels`` and ``benchmark``. All stages but the last return the
same columns as their input. Every stage accepts an empty table, treats null text as empty, and
passes extra columns through unchanged.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from cardvigil.llm import (
    bpe,
    decontamination,
    near_dedup,
    randomness,
    secret_scan,
    toxicity,
)
from cardvigil.llm.documents import sanitize_text, make_temp_column_name
from cardvigil.llm.queries import (
    read_table,
    train_toxicity_model,
    load_training_vocabulary,
)
from cardvigil.session import start_session
from cardvigil.storage.scratch import checkpoint_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the labels. Keep all if none is confirmed toxic."""
    return toxicity.drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and adjust ``n_chars``. No rows are dropped."""
    model = randomness.train(randomness.generate_labelled_samples(docs))
    original_length_col = make_temp_column_name()
    length = F.length(sanitize_text("text"))
    redacted = secret_scan.redact_secrets(
        docs.withColumn(original_length_col, length), model
    )
    return redacted.withColumn(
        "n_chars", col("n_chars") + length - col(original_length_col)
    ).drop(original_length_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text)."""
    vocabulary = load_training_vocabulary()
    decoded = bpe.decode_ids("token_ids", vocabulary)
    return bpe.encode_texts(docs, vocabulary).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "round_trips": decoded == sanitize_text("text").cast("binary"),
        }
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, checkpointing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(start_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
