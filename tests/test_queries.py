"""Tests comparing every query that has a SQL equivalent with its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from cardvigil.fraud.enrichment import Enrichment
from cardvigil.model import OPEN_END_TIME, TRANSACTIONS
from cardvigil.operators.skew import MAX_GROUP_ROWS_SETTING
from cardvigil.queries import (
    analytics,
    analytics_sql,
    audits,
    audits_sql,
    fraud,
    fraud_sql,
    jobs,
    jobs_sql,
    late_arrivals,
    late_arrivals_sql,
    load_steps,
    load_steps_sql,
    loading,
    loading_sql,
    report_steps,
    report_steps_sql,
    streams,
    streams_sql,
)
from cardvigil.sources.export import Export
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    at,
    open_database,
    settings,
    write_export,
)

REFERENCE_SQL = {
    jobs.daily_fraud_report: jobs_sql.NEW_EVENTS,
    jobs.fraud_report_restart: jobs_sql.MART_SUMMARY,
    jobs.fraud_report_all_days: jobs_sql.ALL_DAYS_REPORT,
    jobs.late_row_report_corrections: jobs_sql.LATE_ROW_CORRECTIONS,
    jobs.fraud_case_file: fraud_sql.FRAUD_CASES,
    late_arrivals.reload_repaired_lines: late_arrivals_sql.REPAIR_OUTCOMES,
    loading.feed_file_manifest: loading_sql.FILE_MANIFEST,
    loading.read_transaction_files: loading_sql.VALID_LINES,
    loading.transaction_file_rejects: loading_sql.INVALID_LINES,
    loading.read_terminal_workbooks: loading_sql.TERMINAL_ROWS,
    loading.read_blacklist_workbooks: loading_sql.BLACKLIST_ROWS,
    loading.load_blacklist_facts: loading_sql.LOADED_BLACKLIST,
    loading.extract_source_changes: loading_sql.STAGED_CHANGES,
    loading.stage_transactions_to_database: loading_sql.OLDEST_TRANSACTIONS,
    loading.load_transaction_facts: loading_sql.APPENDED_TRANSACTIONS,
    loading.load_card_history: loading_sql.MERGED_CARDS,
    loading.load_account_history: loading_sql.MERGED_ACCOUNTS,
    loading.load_client_history: loading_sql.MERGED_CLIENTS,
    loading.advance_load_marks: loading_sql.ADVANCED_WATERMARKS,
    loading.copy_facts_by_day: loading_sql.CONTROL_TOTALS,
    fraud.fraud_enriched_transactions: fraud_sql.ENRICHED_LATEST_DAY,
    fraud.fraud_expired_contract: fraud_sql.EXPIRED_CONTRACTS,
    fraud.fraud_blocked_passport: fraud_sql.BLOCKED_PASSPORTS,
    fraud.fraud_expired_passport: fraud_sql.EXPIRED_PASSPORTS,
    fraud.fraud_different_cities: fraud_sql.CITY_CHANGES,
    fraud.fraud_amount_guessing: fraud_sql.BALANCE_GUESSES,
    fraud.fraud_amount_guessing_strict: fraud_sql.STRICT_BALANCE_GUESSES,
    fraud.fraud_report: fraud_sql.LATEST_DAY_REPORT,
    fraud.fraud_report_as_of: fraud_sql.AS_OF_REPORT,
    fraud.report_version_effect: fraud_sql.VERSION_EFFECT,
    fraud.fraud_event_summary: fraud_sql.EVENT_SUMMARY,
    fraud.fraud_alert_episodes: fraud_sql.ALERT_EPISODES,
    fraud.fraud_terminal_hotspots: fraud_sql.TERMINAL_HOTSPOTS,
    fraud.transactions_as_of: fraud_sql.TRANSACTION_CONTEXT,
    fraud.invalid_document_exposure: fraud_sql.DOCUMENT_EXPOSURE,
    fraud.multi_city_operations: fraud_sql.MULTI_CITY_ACTIVITY,
    fraud.guessing_chains: fraud_sql.GUESSING_CHAINS,
    fraud.guessing_threshold_backtest: fraud_sql.THRESHOLD_BACKTEST,
    fraud.common_points_of_use: fraud_sql.COMMON_PURCHASE_POINTS,
    audits.deleted_keys_null_aware: audits_sql.NULL_AWARE_DELETED_KEYS,
    audits.source_history_reconciliation: audits_sql.SOURCE_DRIFT,
    audits.history_integrity_audit: audits_sql.INTEGRITY_VIOLATIONS,
    audits.repair_client_history: audits_sql.REPAIRED_CLIENTS,
    audits.client_change_log: audits_sql.CLIENT_CHANGES,
    audits.orphan_transaction_audit: audits_sql.ORPHAN_COUNTS,
    audits.duplicate_transaction_audit: audits_sql.DUPLICATE_IDS,
    audits.feed_delivery_audit: audits_sql.DELIVERY_QUALITY,
    analytics.card_register_as_of: analytics_sql.CARD_REGISTER,
    analytics.card_stop_list: analytics_sql.STOP_LIST,
    analytics.card_ownership_timeline: analytics_sql.OWNERSHIP_TIMELINE,
    analytics.card_velocity_features: analytics_sql.VELOCITY_FEATURES,
    analytics.city_daily_turnover: analytics_sql.CITY_TURNOVER,
    analytics.linked_client_groups: analytics_sql.CLIENT_GROUPS,
    analytics.blacklist_link_distance: analytics_sql.BLACKLIST_DISTANCES,
    analytics.fraud_risk_propagation: analytics_sql.PROPAGATED_RISK,
    streams.stream_account_versions: streams_sql.STREAMED_ACCOUNT_VERSIONS,
    streams.stream_different_cities: streams_sql.CITY_HOPS,
    streams.stream_amount_guessing: streams_sql.GUESSING_ALERTS,
    streams.stream_document_alerts: streams_sql.DOCUMENT_ALERTS,
    streams.stream_terminal_reject_windows: streams_sql.REJECT_WINDOWS,
    streams.stream_card_bursts: streams_sql.CARD_BURSTS,
    load_steps.file_dates: load_steps_sql.FILE_DATES,
    load_steps.delivery_calendar: load_steps_sql.DELIVERY_CALENDAR,
    load_steps.next_files: load_steps_sql.NEXT_FILES,
    load_steps.files_left_waiting: load_steps_sql.DEFERRED_FILES,
    load_steps.parsed_times: load_steps_sql.PARSED_TIMES,
    load_steps.parsed_amounts: load_steps_sql.PARSED_AMOUNTS,
    load_steps.last_staged_batch: load_steps_sql.LAST_STAGED_BATCH,
    load_steps.unseen_transactions: load_steps_sql.NEW_TRANSACTIONS,
    load_steps.growth_by_day: load_steps_sql.GROWTH_BY_DAY,
    load_steps.source_keys: load_steps_sql.SOURCE_KEYS,
    load_steps.change_times: load_steps_sql.CHANGE_TIMES,
    load_steps.latest_changes: load_steps_sql.LATEST_CHANGES,
    load_steps.vanished_keys: load_steps_sql.DELETED_KEYS,
    load_steps.merge_decisions: load_steps_sql.MERGE_DECISIONS,
    load_steps.version_ends: load_steps_sql.VERSION_ENDS,
    load_steps.marks_after_load: load_steps_sql.WATERMARKS_AFTER_LOAD,
    load_steps.changed_clients: load_steps_sql.CHANGED_CLIENTS,
    load_steps.live_clients: load_steps_sql.LIVE_CLIENTS,
    load_steps.client_coverage: load_steps_sql.CLIENT_COVERAGE,
    load_steps.touched_clients: load_steps_sql.MATCHED_CLIENTS,
    load_steps.edited_clients: load_steps_sql.UPDATED_CLIENTS,
    load_steps.next_client_versions: load_steps_sql.NEXT_CLIENT_VERSIONS,
    load_steps.first_client_versions: load_steps_sql.FIRST_CLIENT_VERSIONS,
    load_steps.client_tombstones: load_steps_sql.CLIENT_TOMBSTONES,
    load_steps.client_versions_ended_by_edits: load_steps_sql.CLIENT_VERSIONS_CLOSED_BY_UPDATES,
    load_steps.client_versions_ended_by_deletions: (
        load_steps_sql.CLIENT_VERSIONS_CLOSED_BY_DELETES
    ),
    report_steps.transaction_days: report_steps_sql.TRANSACTION_DAYS,
    report_steps.report_day: report_steps_sql.REPORT_DAY,
    report_steps.report_day_transactions: fraud_sql.LATEST_TRANSACTIONS,
    report_steps.card_numbers: report_steps_sql.CARD_NUMBERS,
    report_steps.client_names: report_steps_sql.CLIENT_NAMES,
    report_steps.transaction_cards: report_steps_sql.TRANSACTION_CARDS,
    report_steps.transaction_terminals: report_steps_sql.TRANSACTION_TERMINALS,
    report_steps.card_holders: report_steps_sql.CARD_HOLDERS,
    report_steps.client_listings: report_steps_sql.CLIENT_BLACKLIST_ENTRIES,
    report_steps.gaps_to_next: report_steps_sql.GAPS_TO_NEXT,
    report_steps.next_cities: report_steps_sql.NEXT_CITIES,
    report_steps.spans_of_four: report_steps_sql.FOUR_TRANSACTION_SPANS,
    report_steps.previous_results: report_steps_sql.PREVIOUS_RESULTS,
    report_steps.previous_amounts: report_steps_sql.PREVIOUS_AMOUNTS,
    report_steps.guess_flags: report_steps_sql.GUESS_FLAGS,
    report_steps.client_sequences: report_steps_sql.CLIENT_SEQUENCES,
    report_steps.first_rows_past_a_limit: report_steps_sql.FIRST_ROWS_WITH_INVALID_DOCUMENTS,
    report_steps.flagged_transactions: report_steps_sql.FLAGGED_TRANSACTIONS,
    report_steps.event_contacts: report_steps_sql.EVENT_CONTACTS,
    report_steps.unreported_findings: report_steps_sql.UNREPORTED_EVENTS,
    report_steps.reporting_delays: report_steps_sql.REPORTING_DELAYS,
    report_steps.latest_finding: report_steps_sql.LATEST_EVENT_TIME,
    report_steps.marks_after_report: report_steps_sql.WATERMARKS_AFTER_REPORT,
}

# Together, these queries cover every plan for hot keys and for keys with very many versions.
MAIN_SIZE_ADAPTIVE_QUERIES = [
    fraud.fraud_enriched_transactions,
    fraud.fraud_report_as_of,
    fraud.transactions_as_of,
    fraud.multi_city_operations,
    fraud.guessing_chains,
    audits.history_integrity_audit,
    audits.repair_client_history,
    audits.orphan_transaction_audit,
    analytics.card_ownership_timeline,
    analytics.card_velocity_features,
    report_steps.gaps_to_next,
    report_steps.card_holders,
]
# All queries except the load queries can switch plans. ``pytest -m exhaustive`` covers those not listed above.
LOADING_MODULES = {module.__name__ for module in (loading, load_steps, late_arrivals)}
SIZE_ADAPTIVE_QUERIES = [
    pytest.param(
        query,
        marks=() if query in MAIN_SIZE_ADAPTIVE_QUERIES else pytest.mark.exhaustive,
    )
    for query in REFERENCE_SQL
    if query.__module__ not in LOADING_MODULES
]

# Queries with data-dependent control flow, which must handle empty input.
DECIDING = [
    jobs.fraud_report_restart,
    loading.advance_load_marks,
    loading.load_transaction_facts,
    fraud.guessing_threshold_backtest,
    fraud.fraud_event_summary,
    analytics.linked_client_groups,
    analytics.blacklist_link_distance,
    analytics.fraud_risk_propagation,
]


def name_of(query) -> str:
    return query.__name__


@pytest.mark.runs_ahead({})
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_result_matches_reference_sql(result, dirty_database, query):
    assert assert_matches_sql(result, dirty_database, REFERENCE_SQL[query]) > 0


@pytest.mark.runs_ahead(LARGE_SCALE_SETTINGS)
@pytest.mark.parametrize("query", SIZE_ADAPTIVE_QUERIES, ids=name_of)
def test_hot_key_plans_match_reference_sql(result, dirty_database, query):
    assert_matches_sql(result, dirty_database, REFERENCE_SQL[query])


def test_group_skewed_by_join_fanout_is_sliced(spark, tmp_path):
    active_version = (at("1"), OPEN_END_TIME, "N")
    folder = write_export(
        tmp_path,
        fact_transactions=[
            (f"{n}", at(f"2 10:0{n}"), "k", None, None, None, "t") for n in (1, 2)
        ],
        card_history=[("k", "a", *active_version)],
        account_history=[("a", None, "c", *active_version)],
        client_history=[("c", *[None] * 7, *active_version)],
        terminal_history=[
            ("t", "POS", city, None, *active_version) for city in ("Aton", "Bton")
        ]
        * 1_000,
    )
    export = Export(spark, folder)
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "1000"}):
        assert (
            Enrichment(export.read(TRANSACTIONS), export)._folded_days().whole.isEmpty()
        )
        enriched_df = fraud.fraud_enriched_transactions(spark, folder)
    assert (
        assert_matches_sql(
            enriched_df, open_database(folder), fraud_sql.ENRICHED_LATEST_DAY
        )
        == 4_000
    )


@pytest.mark.parametrize("query", DECIDING, ids=name_of)
def test_empty_tables(spark, tmp_path, query):
    folder = write_export(tmp_path)
    assert_matches_sql(
        query(spark, folder), open_database(folder), REFERENCE_SQL[query]
    )
