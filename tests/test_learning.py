"""Tests for model accuracy on the holdout week and for data leakage from it."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cardvigil.fraud.guessing import find_chains
from cardvigil.functions.times import moment
from cardvigil.learning.cards import SEGMENT_FEATURES, predict_attack_risk
from cardvigil.learning.rejects import predict_reject_probabilities
from cardvigil.learning.volume import forecast_hourly_volume
from cardvigil.model import OPEN_END_TIME, TRANSACTIONS
from cardvigil.queries import fraud_sql, learning
from cardvigil.sources.export import Export
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    data_dir,
    open_database,
    get_physical_plan,
    settings,
    write_export,
)

HOLDOUT_START = at("23")
BEFORE_HOLDOUT = f"trans_date < '{HOLDOUT_START}'"


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def database(folder):
    return open_database(folder)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def log_loss(labels: pd.Series, probability) -> float:
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def test_reject_probability_beats_base_rate(spark, folder, database):
    labelled_sql = "FROM fact_transactions WHERE oper_result IN ('SUCCESS', 'REJECT')"
    scored_df = learning.learn_reject_probability(spark, folder)
    columns = "trans_id, trans_date, card_num, amt, oper_result = 'REJECT' AS rejected"
    holdout_sql = f"SELECT {columns} {labelled_sql} AND NOT {BEFORE_HOLDOUT}"
    assert_matches_sql(scored_df.drop("p_reject"), database, holdout_sql)

    base_rate_sql = (
        f"SELECT avg((oper_result = 'REJECT')::INT) {labelled_sql} AND {BEFORE_HOLDOUT}"
    )
    ((base_rate,),) = database.sql(base_rate_sql).fetchall()
    scored_pdf = scored_df.select("rejected", "p_reject").toPandas()
    assert scored_pdf.p_reject.between(0, 1, inclusive="neither").all()
    assert area_under_curve(scored_pdf.rejected, scored_pdf.p_reject) >= 0.68
    assert log_loss(scored_pdf.rejected, scored_pdf.p_reject) < log_loss(
        scored_pdf.rejected, base_rate
    )


def test_high_card_cardinality_keeps_other_factors_broadcast(spark):
    transactions_df = spark.range(20_000).selectExpr(
        "string(id) AS trans_id",
        "make_timestamp_ntz(2024, 3, 1 + id % 29, id % 24, 0, 0) AS trans_date",
        "md5(string(id)) AS card_num",
        "if(id % 2 = 0, 'PAYMENT', 'REFUND') AS oper_type",
        "decimal(id) AS amt",
        "if(id % 7 = 0, 'REJECT', 'SUCCESS') AS oper_result",
        "string(id % 10) AS terminal",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        plan = get_physical_plan(
            predict_reject_probabilities(transactions_df, HOLDOUT_START)
        )
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (1, 3)


def test_attack_risk_ranks_attacked_cards_higher(spark, folder, database):
    scored_df = learning.learn_card_fraud_risk(spark, folder)
    cards_sql = f"""
        SELECT card_num, count(*) AS prior_operations, card_num IN
               (SELECT card_num FROM ({fraud_sql.GUESSING_CHAINS}) WHERE NOT {BEFORE_HOLDOUT}) AS attacked
        FROM fact_transactions WHERE card_num NOT NULL AND {BEFORE_HOLDOUT} GROUP BY card_num"""
    assert_matches_sql(scored_df.drop("risk"), database, cards_sql)
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    assert area_under_curve(scored_pdf.attacked, scored_pdf.risk) >= 0.70


def test_segments_explain_over_a_third_of_the_variance(spark, folder, database):
    segments_df = learning.learn_card_segments(spark, folder)
    features_sql = """
        SELECT card_num, ln(count(*)) AS log_operations, avg(ln(amt)) AS mean_log_amt,
               count(*) FILTER (oper_type = 'CASH_OUT') / count(*) AS cash_share,
               count(*) FILTER (oper_result = 'REJECT') / count(*) AS reject_share,
               count(*) FILTER (hour(trans_date) < 6) / count(*) AS night_share
        FROM fact_transactions WHERE card_num NOT NULL AND trans_date NOT NULL AND amt > 0
        GROUP BY ALL HAVING count(*) >= 5"""
    assert_matches_sql(segments_df.drop("segment"), database, features_sql)
    segments_pdf = segments_df.toPandas()
    features = segments_pdf[SEGMENT_FEATURES]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(segments_pdf.segment).transform("mean")
    assert set(segments_pdf.segment) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.65 * (scaled**2).to_numpy().sum()


def test_volume_forecast_beats_seasonal_naive_baseline(spark, folder, database):
    hourly_counts_sql = "SELECT date_trunc('hour', trans_date), count(*) FROM fact_transactions GROUP BY 1"
    counts = dict(database.sql(hourly_counts_sql).fetchall())
    rows = learning.learn_feed_volume(spark, folder).collect()
    hours = [HOLDOUT_START + timedelta(hours=offset) for offset in range(168)]
    assert_same_rows(
        [row[:2] for row in rows], [(hour, counts.get(hour, 0)) for hour in hours]
    )
    baseline_error = sum(
        abs(actual - counts.get(hour - timedelta(days=7), 0))
        for hour, actual, _ in rows
    )
    assert sum(abs(actual - forecast) for _, actual, forecast in rows) < baseline_error


def test_holdout_data_does_not_leak_into_predictions(spark, dirty_export):
    df = Export(spark, dirty_export).read(TRANSACTIONS)
    is_holdout = col("trans_date") >= moment(HOLDOUT_START)
    flipped_result = when(is_holdout & (col("oper_result") == "REJECT"), "SUCCESS")
    altered_df = df.withColumn(
        "oper_result", flipped_result.otherwise(col("oper_result"))
    )

    def compute_scores(input_df) -> list:
        return [
            predict_reject_probabilities(input_df, HOLDOUT_START).select(
                "trans_id", F.round("p_reject", 9)
            ),
            predict_attack_risk(input_df, find_chains(input_df), HOLDOUT_START).drop(
                "attacked"
            ),
        ]

    for original_scores_df, altered_scores_df in zip(
        compute_scores(df), compute_scores(altered_df)
    ):
        assert_same_rows(original_scores_df, altered_scores_df)
    forecasts = [
        forecast_hourly_volume(input_df, HOLDOUT_START)
        for input_df in (df, df.where(~is_holdout))
    ]
    assert_same_rows(*[forecast_df.drop("actual_rows") for forecast_df in forecasts])


def test_each_anomaly_type_increases_its_score(spark, tmp_path):
    def make_row(trans_id, time, amount, terminal, card="k1") -> tuple:
        return (
            trans_id,
            at(time),
            card,
            "PAYMENT",
            amount and Decimal(amount),
            "SUCCESS",
            terminal,
        )

    baseline_rows = [
        make_row("old", f"{day} 12:30", 90 + day, "home") for day in range(1, 28)
    ]
    other_card_rows = [
        make_row("old", f"{day} 03:30", 200 + day, "away", "k2") for day in range(1, 28)
    ]
    latest_rows = [
        make_row("usual", "29 12:00", 100, "home"),
        make_row("amount_score", "29 12:00", 90_000, "home"),
        make_row("hour_score", "29 03:00", 100, "home"),
        make_row("city_score", "29 12:00", 100, "away"),
        make_row("unknown", "29 12:00", None, None, card=None),
    ]
    folder = write_export(
        tmp_path,
        fact_transactions=baseline_rows + other_card_rows + latest_rows,
        terminal_history=[
            (t, "POS", t, "x", at("1"), OPEN_END_TIME, "N") for t in ("home", "away")
        ],
    )
    scores_by_id = {
        r.trans_id: r
        for r in learning.learn_transaction_anomalies(spark, folder).collect()
    }
    assert (
        len(scores_by_id) == len(latest_rows)
        and scores_by_id["unknown"].anomaly_score < 1
    )
    for score_name in ("amount_score", "hour_score", "city_score"):
        assert (
            scores_by_id[score_name][score_name] > scores_by_id["usual"][score_name] + 2
        )
        assert (
            scores_by_id[score_name].anomaly_score
            > scores_by_id["usual"].anomaly_score + 2
        )


@pytest.mark.parametrize(
    "name", [name for name in dir(learning) if name.startswith("learn_")]
)
def test_models_handle_empty_input(spark, tmp_path, name):
    assert getattr(learning, name)(spark, write_export(tmp_path)).collect() == []
