"""Card-level models: attack risk prediction and behavioural segmentation."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    hour,
    inline,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from cardvigil.fraud.guessing import filter_card_operations
from cardvigil.functions.measures import to_indicator, rejected
from cardvigil.functions.times import moment
from cardvigil.learning.training import (
    WEEK,
    fit_logistic_regression,
    log_amount,
    assemble_features,
)
from cardvigil.operators.frames import union_by_name
from cardvigil.session import run_concurrently
from cardvigil.storage.scratch import pin

RISK_FEATURES = ["log_operations", "reject_share", "log_chains", "was_attacked"]

SEGMENT_FEATURES = [
    "log_operations",
    "mean_log_amt",
    "cash_share",
    "reject_share",
    "night_share",
]
CASH_WITHDRAWAL = "CASH_OUT"
NIGHT_END_HOUR = 6


def predict_attack_risk(
    transactions: DataFrame,
    chains: DataFrame,
    holdout_start: datetime,
    training_weeks: int = 2,
) -> DataFrame:
    """Return each known card's ``risk`` of a guessing chain in the holdout week, with its label.

    The model is trained on equivalent examples from the preceding weeks, so no holdout data leaks
    into it. Attacks are rare, so the coefficients are constrained to be non-negative.
    """
    operations_df = filter_card_operations(transactions).withColumn(
        "is_chain", lit(False)
    )
    attacks_df = chains.select("card_num", "trans_date", lit(True).alias("is_chain"))
    weekly_examples = [
        _build_weekly_example(holdout_start, weeks_ago)
        for weeks_ago in range(training_weeks + 1)
    ]
    features = {
        "log_operations": log("prior_operations"),
        "reject_share": col("rejects") / (col("prior_operations") + 10),
        "log_chains": log1p("chains"),
        "was_attacked": to_indicator(col("chains") > 0),
    }
    examples_df = pin(
        union_by_name([operations_df, attacks_df])
        .groupBy("card_num")
        .agg(array(*weekly_examples).alias("outlooks"))
        .select("card_num", inline("outlooks"))
        .where("prior_operations > 0")
        .withColumns(features),
        "card-outlooks",
    )
    risk = fit_logistic_regression(
        examples_df.where("weeks_ago > 0"), RISK_FEATURES, "attacked", increasing=True
    )
    holdout_df = examples_df.where("weeks_ago = 0")
    return holdout_df.select(
        "card_num", "prior_operations", "attacked", risk.alias("risk")
    )


def _build_weekly_example(holdout_start: datetime, weeks_ago: int) -> Column:
    """Aggregate a card's history before a week, labelled with whether it was attacked that week."""
    week_start = holdout_start - weeks_ago * WEEK
    before_week = col("trans_date") < moment(week_start)
    is_chain = col("is_chain")
    in_week = ~before_week & (col("trans_date") < moment(week_start + WEEK))
    return struct(
        lit(weeks_ago).alias("weeks_ago"),
        count_if(before_week & ~is_chain).alias("prior_operations"),
        count_if(before_week & rejected()).alias("rejects"),
        count_if(before_week & is_chain).alias("chains"),
        bool_or(in_week & is_chain).alias("attacked"),
    )


def compute_behaviour_features(
    transactions: DataFrame, min_operations: int = 5
) -> DataFrame:
    """Compute segmentation features for cards with enough positive-amount operations."""
    return (
        filter_card_operations(transactions)
        .where(col("amt") > 0)
        .groupBy("card_num")
        .agg(
            count("*").alias("operations"),
            avg(log_amount()).alias("mean_log_amt"),
            avg(to_indicator(col("oper_type") == CASH_WITHDRAWAL)).alias("cash_share"),
            avg(to_indicator(rejected())).alias("reject_share"),
            avg(to_indicator(hour("trans_date") < NIGHT_END_HOUR)).alias("night_share"),
        )
        .where(col("operations") >= min_operations)
        .withColumn("log_operations", log("operations"))
        .select("card_num", *SEGMENT_FEATURES)
    )


def segment_cards(
    transactions: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return card features and a ``segment`` from the best k-means run on standardized features."""
    features_df = pin(compute_behaviour_features(transactions), "card-behaviour")
    stats_df = features_df.agg(
        *[struct(avg(name), stddev_pop(name)) for name in SEGMENT_FEATURES]
    )
    feature_stats = dict(zip(SEGMENT_FEATURES, stats_df.first()))
    if not any(stddev for _, stddev in feature_stats.values()):
        return features_df.withColumn("segment", lit(0))

    scaled_columns = {
        f"scaled_{name}": (col(name) - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for name, (mean, stddev) in feature_stats.items()
    }
    assembled_df = assemble_features(
        features_df.withColumns(scaled_columns), list(scaled_columns)
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, tol=1e-2, predictionCol="segment").fit(
            assembled_df
        )

    models = run_concurrently(
        features_df.sparkSession,
        [partial(fit_kmeans, seed) for seed in range(num_runs)],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembled_df).select(*features_df.columns, "segment")
