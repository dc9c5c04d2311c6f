"""Apply the fraud rules to transactions and format the events as report rows or cases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardvigil.fraud.enrichment import Enrichment, PreparedTransactions, VersionMode
from cardvigil.fraud.rules import Thresholds, build_card_rules, build_document_rules
from cardvigil.functions.text import full_name
from cardvigil.functions.times import moment
from cardvigil.model import AMOUNT, REPORT_SCHEMA, TEXT, TIME, build_schema
from cardvigil.operators.frames import union_by_name, explode_labels
from cardvigil.sources.export import DataStore

CASE_SCHEMA = build_schema(
    event_type=TEXT,
    event_dt=TIME,
    trans_id=TEXT,
    card_num=TEXT,
    client_id=TEXT,
    terminal=TEXT,
    terminal_city=TEXT,
    amt=AMOUNT,
    oper_result=TEXT,
)
EVENT_COLUMNS = [*CASE_SCHEMA.names, "passport_num", "fio", "phone"]


def detect_events(
    transactions: DataFrame | PreparedTransactions,
    stored: DataStore,
    versions: VersionMode = VersionMode.ALL,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return one row per enriched row and violated rule, labelled by ``event_type``.

    Each calendar day is evaluated independently. Document rules check only a client's first row of
    the day, so an invalid document raises one event per day.
    """
    enriched = Enrichment(transactions, stored, versions)
    document_violations = explode_labels(
        enriched.first_rows_at_risk(), "event_type", build_document_rules()
    )
    card_violations = enriched.card_findings(build_card_rules(thresholds))
    return union_by_name(
        to_events(df).select(*EVENT_COLUMNS)
        for df in (document_violations, card_violations)
    )


def to_events(violations: DataFrame) -> DataFrame:
    """Add the event timestamp and the client's full name."""
    return violations.withColumns({"event_dt": col("trans_date"), "fio": full_name()})


def build_report_rows(events: DataFrame, report_time: datetime) -> DataFrame:
    """Convert events to the fraud mart schema, keeping duplicates."""
    with_report_dt = events.withColumn("report_dt", moment(report_time))
    return with_report_dt.select(*REPORT_SCHEMA.names)


def build_cases(transactions: DataFrame, stored: DataStore) -> DataFrame:
    """Return the distinct events detected with as-of joins, with their transaction details."""
    events = detect_events(transactions, stored, VersionMode.AS_OF)
    return events.select(*CASE_SCHEMA.names).distinct()
