"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms toxic texts but rarely labels clean ones. Given the class ``prior``, the
fraction of toxic texts in the corpus, the risk on negatives can still be estimated: it is the loss
of classifying all unlabelled texts as negative, minus ``prior`` times that loss on the positives. A
negative estimate indicates overfitting, and triggers a gradient ascent step (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The model is linear. Its features (*cues*) are words and prefixes over-represented in the positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, inline, lit, log, when, xxhash64

from cardvigil.llm.arrays import to_list_array
from cardvigil.llm.characters import Words
from cardvigil.llm.documents import take_bounded_sample, project, sanitize_text
from cardvigil.llm.optimiser import Adam, sigmoid
from cardvigil.llm.workers import apply_model
from cardvigil.storage.scratch import pin, temporary_pins

MAX_POSITIVES = 5_000
MAX_UNLABELLED = 15_000
MAX_FEATURES = 1_000
STEM_BYTES = (4, 6)
# Feature selection thresholds: lift in positive over unlabelled texts, and the G-test statistic.
MIN_LIFT = 2.0
MIN_G_STATISTIC = 4.0
THRESHOLD = 0.5


def _hash_terms(texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's word and prefix hashes, and its word count."""
    words = Words(texts)
    stems = [words.hashes(length) + np.uint64(length) for length in STEM_BYTES]
    terms = np.column_stack([words.hashes(), *stems]).view(np.int64)
    return to_list_array(terms.ravel(), terms.shape[1] * words.offsets), words.counts


def _compute_term_weights(
    text_indices: np.ndarray, term_ids: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct term ids, their weights, and the per-text offsets.

    Weights saturate with term frequency and are normalised by text length.
    """
    pairs, counts = np.unique(text_indices << 32 | term_ids, return_counts=True)
    rows, distinct_ids = np.divmod(pairs, 1 << 32)
    weights = 2 * counts / (counts + 3 + word_counts[rows] / 300)
    return distinct_ids, weights, np.searchsorted(rows, np.arange(len(word_counts) + 1))


def _compute_term_presence(texts: pa.Array) -> pa.Array:
    """Score term presence per text as integer percentages, so that sums are order-independent.

    Long texts contain many rare terms by chance, so a single occurrence there gets a low score.
    """
    terms, word_counts = _hash_terms(texts)
    text_indices = terms.value_parent_indices().to_numpy()
    encoded = terms.values.dictionary_encode()
    term_ids, weights, offsets = _compute_term_weights(
        text_indices, encoded.indices.to_numpy(), word_counts
    )
    columns = [
        encoded.dictionary.take(term_ids),
        np.rint(100 * weights.clip(max=1)).astype("i4"),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(columns, ["term", "percent"]), offsets
    )


class SparseFeatureMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def of(cls, entries: pa.ListArray) -> SparseFeatureMatrix:
        columns, values = map(np.asarray, entries.flatten().flatten())
        return cls(
            np.asarray(entries.value_parent_indices()), columns, values, len(entries)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, gradients: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * gradients[self.rows], width)


@dataclass(frozen=True)
class TermVectorizer:
    hashes: pa.Array

    def features(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's sparse feature vector as (feature index, term weight) pairs."""
        terms, word_counts = _hash_terms(texts)
        feature_ids = pc.index_in(terms.values, self.hashes).fill_null(-1).to_numpy()
        matches = np.flatnonzero(feature_ids >= 0)
        text_indices = np.searchsorted(terms.offsets, matches, "right") - 1
        *columns, offsets = _compute_term_weights(
            text_indices, feature_ids[matches], word_counts
        )
        return to_list_array(
            pa.StructArray.from_arrays(columns, ["cue", "strength"]), offsets
        )


@dataclass(frozen=True)
class ToxicityModel:
    cues: TermVectorizer
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        logits = (
            SparseFeatureMatrix.of(self.cues.features(texts)).times(self.weights)
            + self.bias
        )
        return pa.array(sigmoid(logits))


def compute_risk_gradients(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the per-logit gradients for non-negative PU training with logistic loss."""
    scores = sigmoid(logits)
    positive_weights = is_positive * prior / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    if negative_weights @ np.logaddexp(0, logits) < 0:
        return -negative_weights * scores
    return negative_weights * scores - positive_weights * (1 - scores)


def minimise_risk(
    features: SparseFeatureMatrix,
    is_positive: np.ndarray,
    prior: float,
    width: int,
    num_steps: int = 400,
    l1_strength: float = 0.5,
) -> tuple[np.ndarray, float]:
    """Fit the model and return its non-negative weights and its bias.

    The L1 penalty per unit of weight equals a loss of ``l1_strength`` on one positive example,
    which drives the weights of redundant features to zero.
    """
    weights, bias = np.ones(width), np.array([-2.0])
    optimiser = Adam([weights, bias], rate=0.1)
    for _ in range(num_steps):
        gradients = compute_risk_gradients(
            features.times(weights) + bias, is_positive, prior
        )
        penalty = l1_strength * prior / is_positive.sum()
        optimiser.step(
            [features.transposed_times(gradients, width) + penalty, gradients.sum()]
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _g_statistic_component(hits: Column, total: int, pooled_rate: Column) -> Column:
    """Return one sample's contribution to the G-test statistic, given the pooled rate."""
    cells = (hits, total * pooled_rate), (total - hits, total * (1 - pooled_rate))
    return sum(
        when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )


def _select_features(
    examples: DataFrame, sample_sizes: dict[bool, int], max_cues: int
) -> TermVectorizer:
    def weighted_doc_freq(condition: Column) -> Column:
        return F.sum(when(condition, col("percent")).otherwise(0)) / 100

    is_positive = col("confirmed")
    result_type = "array<struct<term: long, percent: int>>"
    terms = apply_model(
        examples.sparkSession, _compute_term_presence, result_type, col("text")
    )
    doc_freqs = (
        project(examples, confirmed=is_positive, terms=terms)
        .select(is_positive, inline("terms"))
        .groupBy("term")
        .agg(
            weighted_doc_freq(is_positive).alias("toxic"),
            weighted_doc_freq(~is_positive).alias("any"),
        )
    )
    positive_freq = col("toxic")
    unlabelled_freq = col("any")
    pooled_rate = (positive_freq + unlabelled_freq) / sum(sample_sizes.values())
    g_statistic = _g_statistic_component(
        positive_freq, sample_sizes[True], pooled_rate
    ) + _g_statistic_component(unlabelled_freq, sample_sizes[False], pooled_rate)
    has_min_lift = (
        positive_freq / sample_sizes[True]
        >= MIN_LIFT * unlabelled_freq / sample_sizes[False]
    )
    ranked_terms = doc_freqs.where(
        has_min_lift & (g_statistic >= MIN_G_STATISTIC)
    ).orderBy(g_statistic.desc(), "term")
    return TermVectorizer(
        pa.array([row.term for row in ranked_terms.take(max_cues)], pa.int64())
    )


def train(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    text_column: str = "text",
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
    max_cues: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train on at most ``max_positives`` and ``max_unlabelled`` distinct, untruncated texts.

    ``prior`` is the fraction of unlabelled texts that are toxic. Only feature vectors of at most
    ``max_cues`` features are collected to the driver, not the texts. If either sample is empty, the
    model scores every text 0.
    """

    def sample_examples(df: DataFrame, limit: int, label: bool) -> DataFrame:
        texts = take_bounded_sample(project(df, text=sanitize_text(text_column)), limit)
        return texts.withColumn("confirmed", lit(label))

    spark = positives.sparkSession
    samples = sample_examples(positives, max_positives, True), sample_examples(
        unlabelled, max_unlabelled, False
    )
    with temporary_pins(spark):
        examples = pin(samples[0].union(samples[1]), "examples")
        sample_sizes = dict(examples.groupBy("confirmed").count().collect())
        if len(sample_sizes) < 2:
            return ToxicityModel(
                TermVectorizer(pa.array([], pa.int64())), np.zeros(0), -np.inf
            )
        vectorizer = _select_features(examples, sample_sizes, max_cues)
        feature_vectors = apply_model(
            spark,
            vectorizer.features,
            "array<struct<cue: long, strength: double>>",
            col("text"),
        )
        sort_key = xxhash64("text").alias("order")
        training_df = examples.select(
            "confirmed", sort_key, feature_vectors.alias("cues")
        )
        table = training_df.toArrow().sort_by(
            [("confirmed", "ascending"), ("order", "ascending")]
        )
    features = SparseFeatureMatrix.of(table["cues"].combine_chunks())
    is_positive = table["confirmed"]
    fitted_params = minimise_risk(
        features, is_positive.to_numpy(), prior, len(vectorizer.hashes)
    )
    return ToxicityModel(vectorizer, *fitted_params)


def train_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Train from a labelled random sample of documents, where ``toxic`` is 1, 0 or null (unknown).

    The labels provide the class prior and the positives, and all ``docs`` count as unlabelled. A
    document is positive if any of its labels is 1. Labels with a null id are ignored.
    """
    doc_labels = (
        labels.dropna(subset=id_column)
        .groupBy(id_column)
        .agg(F.max("toxic").alias("toxic"))
    )
    prior = doc_labels.agg(avg("toxic")).first()[0] or 0.0
    toxic_ids = doc_labels.where("toxic = 1").join(
        docs.select(id_column), id_column, "semi"
    )
    with temporary_pins(docs.sparkSession):
        sampled_ids = pin(
            take_bounded_sample(toxic_ids.select(id_column), max_positives), "confirmed"
        )
        positives = docs.join(broadcast(sampled_ids), id_column, "semi")
        return train(positives, docs, prior, text_column, max_positives, max_unlabelled)


def score_texts(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1], and ``predicted``: 1 if the score is >= 0.5, else 0.

    Null and empty texts score the same as texts with no matching features. Each row is scored
    independently on its full text, with no shuffle.
    """
    scores = apply_model(
        docs.sparkSession, model.score, "double", sanitize_text(text_column)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return docs.withColumn("score", scores).withColumn("predicted", predicted)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Filter out the rows that ``score_texts`` predicts to be toxic, without adding columns."""
    scores = apply_model(
        docs.sparkSession, model.score, "double", sanitize_text(text_column)
    )
    return docs.where(scores < THRESHOLD)
