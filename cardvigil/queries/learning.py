"""Queries that train each model on earlier stored days and apply it to the most recent ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardvigil.fraud.context import city_timeline
from cardvigil.fraud.guessing import find_chains
from cardvigil.functions.times import calendar_day, day_of
from cardvigil.learning.anomalies import compute_anomaly_scores
from cardvigil.learning.cards import predict_attack_risk, segment_cards
from cardvigil.learning.rejects import predict_reject_probabilities
from cardvigil.learning.training import get_holdout_start
from cardvigil.learning.volume import forecast_hourly_volume
from cardvigil.model import TRANSACTIONS
from cardvigil.sources.export import Export


def learn_reject_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rejection probability of each transaction in the last week."""
    export = Export(spark, data_dir)
    return predict_reject_probabilities(
        export.read(TRANSACTIONS), get_holdout_start(export.latest_day())
    )


def learn_card_fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each card's risk of an amount-guessing attack in the last week from earlier data."""
    export = Export(spark, data_dir)
    transactions = export.read(TRANSACTIONS)
    return predict_attack_risk(
        transactions, find_chains(transactions), get_holdout_start(export.latest_day())
    )


def learn_card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into four behavioural segments."""
    return segment_cards(Export(spark, data_dir).read(TRANSACTIONS))


def learn_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly transaction counts for the last week, if data exists."""
    export = Export(spark, data_dir)
    latest_day = export.latest_day()
    forecast = forecast_hourly_volume(
        export.read(TRANSACTIONS), get_holdout_start(latest_day)
    )
    return forecast if latest_day else forecast.limit(0)


def learn_transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest day's transactions against per-card baselines from all earlier days."""
    export = Export(spark, data_dir)
    latest_day = export.latest_day()
    historical = export.read(TRANSACTIONS).where(
        day_of("trans_date") < calendar_day(latest_day)
    )
    current = export.transactions_on([latest_day] if latest_day else [])
    return compute_anomaly_scores(historical, current, city_timeline(export))
