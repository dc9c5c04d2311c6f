"""Intermediate results of the daily report, for tracing why an event was or wasn't raised.

Each query uses the same operator as the report itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardvigil.fraud import enrichment
from cardvigil.fraud.events import detect_events
from cardvigil.fraud.rules import get_document_expiry_columns, build_document_rules
from cardvigil.functions.measures import any_of
from cardvigil.functions.text import full_name
from cardvigil.functions.times import day_of, moment, seconds_between
from cardvigil.model import CARDS, CLIENTS, TERMINALS, TRANSACTIONS, Dimension
from cardvigil.operators.skew import find_hot_groups
from cardvigil.plans.report import get_latest_event_time, run_daily_report
from cardvigil.queries.workspace import REPORT_TIME, warehouse_copy
from cardvigil.sources.export import Export, get_latest_transactions
from cardvigil.storage.control import REPORT_WATERMARK_KEY

BASE_COLUMNS = ["trans_id", "trans_date", "card_num"]


def transaction_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar day in which each transaction is evaluated."""
    transactions = Export(spark, data_dir).read(TRANSACTIONS)
    return transactions.select(*BASE_COLUMNS, day_of("trans_date").alias("trans_day"))


def report_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report day, which is the latest day with a transaction."""
    return transaction_days(spark, data_dir).agg(F.max("trans_day").alias("latest_day"))


def report_day_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's input transactions."""
    return get_latest_transactions(Export(spark, data_dir))


def card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card version's stored number and its normalized join key."""
    return enrichment.read_joinable_history(Export(spark, data_dir), CARDS).select(
        "stored_card_num", "card_num"
    )


def client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client version's full name as formatted in the report."""
    clients = Export(spark, data_dir).read(CLIENTS)
    return clients.select("client_id", "effective_from", full_name().alias("fio"))


def _join_all_versions(export: Export, dimension: Dimension) -> DataFrame:
    transactions = export.read(TRANSACTIONS)
    history = enrichment.AllVersionsHistory.of(export, dimension)
    hot_groups = find_hot_groups(transactions, [history.key])
    return history.attach(transactions, "trans_date", hot=hot_groups)


def transaction_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to every version of its card."""
    joined = _join_all_versions(Export(spark, data_dir), CARDS)
    return joined.select(*BASE_COLUMNS, "account", "cards_from")


def transaction_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to every version of its terminal."""
    joined = _join_all_versions(Export(spark, data_dir), TERMINALS)
    return joined.select(*BASE_COLUMNS, "terminal", "terminal_city", "terminals_from")


def card_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cards to their accounts and clients across all versions."""
    holders = enrichment.build_card_holders(
        Export(spark, data_dir), enrichment.VersionMode.ALL
    ).rows
    return holders.select(
        "card_num", "account", "valid_to", "client_id", "passport_num"
    )


def client_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every client version with its blacklist entries, if any."""
    export = Export(spark, data_dir)
    joined = enrichment.join_blacklist(export.read(CLIENTS), export)
    return joined.select("client_id", "effective_from", "passport_num", "entry_dt")


def _build_card_features(export: Export, *features: str) -> DataFrame:
    enriched = enrichment.Enrichment(get_latest_transactions(export), export)
    return enriched.card_days(*BASE_COLUMNS, *features)


def gaps_to_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds between each enriched row and the next row for the same card."""
    return _build_card_features(Export(spark, data_dir), "gap_next_s")


def next_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city of each enriched row and of the next row for the same card."""
    return _build_card_features(Export(spark, data_dir), "terminal_city", "next_city")


def spans_of_four(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds spanned by each enriched row and its card's three preceding rows."""
    return _build_card_features(Export(spark, data_dir), "span_three_s")


def previous_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each enriched row and of its card's two preceding rows."""
    return _build_card_features(
        Export(spark, data_dir), "oper_result", "result_back1", "result_back2"
    )


def previous_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of each enriched row and of its card's two preceding rows."""
    return _build_card_features(
        Export(spark, data_dir), "amt", "amt_back1", "amt_back2"
    )


def guess_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag enriched rows that complete the amount-guessing pattern, regardless of elapsed time."""
    return _build_card_features(Export(spark, data_dir), "guess_flag")


def client_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enriched row's sequence number per client and day."""
    export = Export(spark, data_dir)
    enriched = enrichment.Enrichment(get_latest_transactions(export), export)
    return enriched.numbered_rows(*BASE_COLUMNS, "client_id")


def first_rows_past_a_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients' first rows that violate a document rule. Null expiry dates never match."""
    export = Export(spark, data_dir)
    first_rows = enrichment.Enrichment(
        get_latest_transactions(export), export
    ).first_rows_at_risk()
    flagged = first_rows.where(any_of(build_document_rules().values()))
    return flagged.select(*BASE_COLUMNS, *get_document_expiry_columns().values())


def _detect_latest_events(export: Export) -> DataFrame:
    return detect_events(get_latest_transactions(export), export)


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events from all five fraud rules without deduplication."""
    events = _detect_latest_events(Export(spark, data_dir)).withColumnRenamed(
        "event_dt", "trans_date"
    )
    return events.select(*BASE_COLUMNS, "event_type")


def event_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fraud event with the data mart's column names and its source transaction ID."""
    events = _detect_latest_events(Export(spark, data_dir))
    return events.select(
        "trans_id", "event_dt", "passport_num", "fio", "phone", "event_type"
    )


def unreported_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud events strictly after the report watermark."""
    watermark = Export(spark, data_dir).mark(REPORT_WATERMARK_KEY)
    return flagged_transactions(spark, data_dir).where(
        col("trans_date") > moment(watermark)
    )


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay in seconds between each fraud event and the report run."""
    delay = seconds_between("trans_date", moment(REPORT_TIME))
    return flagged_transactions(spark, data_dir).withColumn("delay_s", delay)


def latest_finding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time of the latest fraud event, or null if there is none."""
    return get_latest_event_time(_detect_latest_events(Export(spark, data_dir)))


def marks_after_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report and return its watermarks: the latest event time and the run time."""
    warehouse = warehouse_copy(Export(spark, data_dir))
    run_daily_report(warehouse, REPORT_TIME)
    return warehouse.report_marks.frame()
