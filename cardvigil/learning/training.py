"""Shared training helpers: the holdout week and a classifier that scores as a column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, greatest, least, lit, log

from cardvigil.functions.times import start_of_day
from cardvigil.model import INITIAL_WATERMARK
from cardvigil.storage.scratch import pin

WEEK = timedelta(days=7)

# Keeps every probability strictly between 0 and 1.
MAX_LOG_ODDS = 14.0
# Weights are rounded to this many decimals so that summation order doesn't affect scores.
WEIGHT_DECIMALS = 5


def get_holdout_start(latest_day: date | None) -> datetime:
    """Return the start of the last stored week, which is used for scoring but never for training."""
    return (
        start_of_day(latest_day) - timedelta(days=6)
        if latest_day
        else INITIAL_WATERMARK
    )


def log_amount() -> Column:
    """Return the natural logarithm of the amount, or null if the amount is not positive."""
    return log(col("amt").cast("double"))


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def fit_logistic_regression(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    increasing: bool = False,
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    With ``increasing``, coefficients are constrained to be non-negative. If the training data
    doesn't contain both classes, return its smoothed base rate.
    """
    examples_df = pin(
        train_df.selectExpr(*features, f"double({label}) AS label"), "examples"
    )
    num_rows, num_positives = examples_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_rows):
        log_odds = lit(
            math.log((num_positives + 0.5) / (num_rows - num_positives + 0.5))
        )
    else:
        estimator = LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-5)
        if increasing:
            lower_bounds = Matrices.dense(1, len(features), [0.0] * len(features))
            estimator.setLowerBoundsOnCoefficients(lower_bounds)
        model = estimator.fit(assemble_features(examples_df, features))
        log_odds = lit(round(model.intercept, WEIGHT_DECIMALS))
        for feature, weight in zip(features, model.coefficients):
            log_odds += col(feature) * round(float(weight), WEIGHT_DECIMALS)
    clipped_log_odds = greatest(least(log_odds, lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS))
    return 1 / (1 + exp(-clipped_log_odds))
