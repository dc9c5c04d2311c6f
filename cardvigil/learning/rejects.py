"""Rejection probability model, used to identify operations with unexpected outcomes."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hour,
    isnotnull,
    lit,
    log,
    try_divide,
)

from cardvigil.functions.measures import to_indicator, rejected, succeeded
from cardvigil.functions.times import moment
from cardvigil.learning.training import fit_logistic_regression, log_amount
from cardvigil.operators.skew import hot_groups_by, lookup_join
from cardvigil.session import run_concurrently
from cardvigil.storage.scratch import pin

# Target-encoded factors and the pseudo-counts that smooth them towards the global reject rate.
# Cards vary the most, so they get the least smoothing.
FACTOR_PRIOR_WEIGHTS = {"oper_type": 50, "hour": 50, "terminal": 100, "card_num": 20}
FEATURES = [
    *[f"{factor}_odds" for factor in FACTOR_PRIOR_WEIGHTS],
    "log_amt",
    "relative_amt",
]
AMOUNT_PRIOR_WEIGHT = 2
# Factors whose totals may be too large to broadcast are joined first, while the rows are narrow.
JOIN_ORDER = ["terminal", "card_num", "oper_type", "hour"]


def predict_reject_probabilities(
    transactions: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Score successful and rejected operations from ``holdout_start`` on, training on earlier ones.

    The features are the historical reject rates by card, terminal, operation type and hour, plus
    the log amount, both absolute and relative to the card's mean.
    """
    labelled_df = transactions.where(succeeded() | rejected()).withColumns(
        {"rejected": rejected(), "hour": hour("trans_date")}
    )
    train_df = labelled_df.where(col("trans_date") < moment(holdout_start))
    holdout_df = labelled_df.where(col("trans_date") >= moment(holdout_start))
    profiles = _FactorProfiles(train_df, scored=labelled_df)
    probability = fit_logistic_regression(
        profiles.features(train_df, own_rows=True), FEATURES, "rejected"
    )
    return profiles.features(holdout_df, own_rows=False).select(
        "trans_id",
        "trans_date",
        "card_num",
        "amt",
        "rejected",
        probability.alias("p_reject"),
    )


def _materialize_factor_totals(totals_df: DataFrame, factor: str) -> DataFrame:
    """Materialize one factor's totals separately, so low-cardinality factors can be broadcast."""
    count_exprs = [f"{name} AS {factor}_{name}" for name in ("seen", "rejects")]
    amount_columns = ["sized", "size_sum"] if factor == "card_num" else []
    return pin(
        totals_df.where(isnotnull(factor)).selectExpr(
            factor, *count_exprs, *amount_columns
        ),
        "profile",
    )


class _FactorProfiles:
    """Training set aggregates for each value of each factor, used for target encoding."""

    def __init__(self, train_df: DataFrame, scored: DataFrame):
        totals_df = train_df.groupingSets(
            [[factor] for factor in FACTOR_PRIOR_WEIGHTS], *FACTOR_PRIOR_WEIGHTS
        ).agg(
            count("*").alias("seen"),
            count_if("rejected").alias("rejects"),
            count(log_amount()).alias("sized"),
            F.sum(log_amount()).alias("size_sum"),
        )
        tasks = [
            partial(pin, totals_df, "profiles"),
            partial(
                hot_groups_by, scored, [[factor] for factor in FACTOR_PRIOR_WEIGHTS]
            ),
        ]
        totals_df, hot_groups = run_concurrently(train_df.sparkSession, tasks)
        tasks = [
            partial(_materialize_factor_totals, totals_df, factor)
            for factor in FACTOR_PRIOR_WEIGHTS
        ]
        lookup_tables = run_concurrently(train_df.sparkSession, tasks)
        self.by_factor = dict(zip(FACTOR_PRIOR_WEIGHTS, zip(lookup_tables, hot_groups)))
        global_stats_df = totals_df.where(isnotnull("hour")).agg(
            (F.sum("rejects") + 0.5) / (F.sum("seen") + 1),
            try_divide(F.sum("size_sum"), F.sum("sized")),
        )
        reject_rate, mean_log_amt = global_stats_df.first()
        self.rate = reject_rate or 0.5
        self.size = mean_log_amt or 0.0

    def features(self, df: DataFrame, *, own_rows: bool) -> DataFrame:
        """Add feature columns. With ``own_rows``, use leave-one-out totals to avoid label leakage."""

        def get_adjusted_total(total_column: str, row_value: Column) -> Column:
            total = col(total_column) - row_value if own_rows else col(total_column)
            return coalesce(total, lit(0))

        joined_df = df
        for factor in JOIN_ORDER:
            totals_df, hot_groups = self.by_factor[factor]
            joined_df = lookup_join(joined_df, totals_df, [factor], hot=hot_groups)

        feature_columns, log_amt = {}, log_amount()
        for factor, weight in FACTOR_PRIOR_WEIGHTS.items():
            rejects = (
                get_adjusted_total(f"{factor}_rejects", to_indicator(col("rejected")))
                + weight * self.rate
            )
            reject_rate = rejects / (
                get_adjusted_total(f"{factor}_seen", lit(1)) + weight
            )
            feature_columns[f"{factor}_odds"] = log(reject_rate / (1 - reject_rate))
        log_amt_sum = (
            get_adjusted_total("size_sum", log_amt) + AMOUNT_PRIOR_WEIGHT * self.size
        )
        mean_log_amt = log_amt_sum / (
            get_adjusted_total("sized", to_indicator(isnotnull(log_amt)))
            + AMOUNT_PRIOR_WEIGHT
        )
        feature_columns["relative_amt"] = coalesce(log_amt - mean_log_amt, lit(0.0))
        feature_columns["log_amt"] = coalesce(log_amt, lit(self.size))
        return joined_df.withColumns(feature_columns).select(
            *df.columns, *feature_columns
        )
