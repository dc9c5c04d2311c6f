"""Fraud rule queries with evidence columns, and analyses of the full transaction history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardvigil.fraud import cities, context, guessing, rules, summaries
from cardvigil.fraud.enrichment import Enrichment, PreparedTransactions, VersionMode
from cardvigil.fraud.events import (
    to_events,
    build_cases,
    detect_events,
    build_report_rows,
)
from cardvigil.model import TRANSACTIONS
from cardvigil.queries.workspace import REPORT_TIME
from cardvigil.session import run_concurrently
from cardvigil.sources.export import Export, get_latest_transactions

EVENT_COLUMNS = ["trans_id", "event_dt", "card_num", "passport_num", "fio", "phone"]


def fraud_enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest day's transactions to all dimension versions and add the rule features."""
    export = Export(spark, data_dir)
    return Enrichment(get_latest_transactions(export), export).numbered_rows(
        *[
            "trans_id",
            "trans_date",
            "card_num",
            "amt",
            "oper_result",
            "terminal",
            "terminal_city",
        ],
        *["account", "valid_to", "client_id", "last_name", "first_name", "patronymic"],
        *["passport_num", "passport_valid_to", "phone", "entry_dt"],
        *["gap_next_s", "next_city", "span_three_s", "guess_flag"],
    )


def _run_document_rule(export: Export, rule: str, *evidence_columns: str) -> DataFrame:
    candidates = Enrichment(
        get_latest_transactions(export), export
    ).first_rows_at_risk()
    flagged = candidates.where(rules.build_document_rules()[rule])
    return to_events(flagged).select("client_id", *EVENT_COLUMNS, *evidence_columns)


def _run_card_rule(
    export: Export, rule: str, *evidence_columns: str, **thresholds: int
) -> DataFrame:
    condition = rules.build_card_rules(rules.Thresholds(**thresholds))[rule]
    flagged = Enrichment(get_latest_transactions(export), export).card_findings(
        {rule: condition}
    )
    return to_events(flagged).select(*EVENT_COLUMNS, *evidence_columns)


def fraud_expired_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clients whose first transaction of the latest day used an expired account contract."""
    return _run_document_rule(
        Export(spark, data_dir), rules.EXPIRED_CONTRACT, "account", "valid_to"
    )


def fraud_blocked_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clients whose passport was blacklisted before their first transaction of the latest day."""
    return _run_document_rule(
        Export(spark, data_dir), rules.BLOCKED_PASSPORT, "entry_dt"
    )


def fraud_expired_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clients whose passport expired before their first transaction of the latest day."""
    return _run_document_rule(
        Export(spark, data_dir), rules.EXPIRED_PASSPORT, "passport_valid_to"
    )


def fraud_different_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the latest day's transactions whose card is next used in another city within an hour."""
    evidence_columns = ["terminal_city", "next_city", "gap_next_s"]
    return _run_card_rule(
        Export(spark, data_dir), rules.DIFFERENT_CITIES, *evidence_columns
    )


def fraud_amount_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the latest day's transactions that succeed shortly after two larger rejected attempts."""
    evidence_columns = ["amt", "amt_back1", "amt_back2", "span_three_s"]
    return _run_card_rule(
        Export(spark, data_dir), rules.AMOUNT_GUESSING, *evidence_columns
    )


def fraud_amount_guessing_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the latest day's transactions that succeed shortly after three larger rejected attempts."""
    evidence_columns = ["amt", "amt_back3", "span_three_s"]
    return _run_card_rule(
        Export(spark, data_dir),
        rules.AMOUNT_GUESSING,
        *evidence_columns,
        guess_rejects=3,
    )


def fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fraud events for the latest day, including those already reported."""
    export = Export(spark, data_dir)
    return build_report_rows(
        detect_events(get_latest_transactions(export), export), REPORT_TIME
    )


def fraud_report_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's fraud events, using dimension versions as of transaction time."""
    export = Export(spark, data_dir)
    events = detect_events(get_latest_transactions(export), export, VersionMode.AS_OF)
    return build_report_rows(events, REPORT_TIME)


def report_version_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the report that joins all dimension versions with the one that uses as-of joins."""
    export = Export(spark, data_dir)
    detect = partial(
        detect_events, PreparedTransactions.shared(export.read(TRANSACTIONS)), export
    )
    tasks = [partial(detect, VersionMode.ALL), partial(detect, VersionMode.AS_OF)]
    return summaries.compare_version_modes(*run_concurrently(spark, tasks))


def _build_cases(export: Export) -> DataFrame:
    return build_cases(export.read(TRANSACTIONS), export)


def fraud_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud cases by day, rule and city, with subtotals."""
    return summaries.summarize_events(_build_cases(Export(spark, data_dir)))


def fraud_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fraud cases into episodes of consecutive days per client and rule."""
    export = Export(spark, data_dir)
    return summaries.find_alert_episodes(_build_cases(export), export.latest_day())


def fraud_terminal_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terminals per city by number of distinct cards in fraud cases."""
    return summaries.find_terminal_hotspots(_build_cases(Export(spark, data_dir)))


def transactions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its point-in-time account, client, passport and city."""
    export = Export(spark, data_dir)
    return context.with_context(export.read(TRANSACTIONS), export).select(
        *[*TRANSACTIONS.columns, "account", "valid_to", "client_id"],
        *["passport_num", "passport_valid_to", "terminal_city", "listed_dt"],
    )


def invalid_document_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each client's transactions with an expired contract or a blacklisted or expired passport."""
    export = Export(spark, data_dir)
    return context.aggregate_document_exposure(export.read(TRANSACTIONS), export)


def multi_city_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every use of a card within an hour of its use in another city."""
    export = Export(spark, data_dir)
    return cities.find_multi_city_usage(
        export.read(TRANSACTIONS), context.city_timeline(export)
    )


def guessing_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of at least three rejected attempts of decreasing amount followed by a success."""
    return guessing.find_chains(Export(spark, data_dir).read(TRANSACTIONS))


def guessing_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts the amount-guessing rule would have raised for twelve threshold pairs."""
    return guessing.backtest_thresholds(Export(spark, data_dir).read(TRANSACTIONS))


def common_points_of_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals used by multiple cards in the two weeks before those cards were misused."""
    transactions = Export(spark, data_dir).read(TRANSACTIONS)
    return guessing.find_common_purchase_points(
        transactions, guessing.find_chains(transactions)
    )
