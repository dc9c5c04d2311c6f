"""DuckDB SQL equivalents of the ``report_steps`` queries."""

from __future__ import annotations

from cardvigil.queries.fraud_sql import (
    FULL_NAME,
    LATEST_DAY,
    LATEST_TRANSACTIONS,
    REPORT_TIME,
    enriched_sql,
    events_sql,
)
from cardvigil.queries.loading_sql import mark

_BASE_COLUMNS = "trans_id, trans_date, t.card_num"
_NORMALIZED_CARD_NUM = "nullif(rtrim(c.card_num, ' '), '')"

TRANSACTION_DAYS = (
    f"SELECT {_BASE_COLUMNS}, trans_date::DATE AS trans_day FROM fact_transactions t"
)
REPORT_DAY = f"SELECT {LATEST_DAY} AS latest_day"

CARD_NUMBERS = f"""
SELECT c.card_num AS stored_card_num, {_NORMALIZED_CARD_NUM} AS card_num FROM card_history c
"""

CLIENT_NAMES = (
    f"SELECT client_id, effective_from, {FULL_NAME} AS fio FROM client_history"
)

TRANSACTION_CARDS = f"""
SELECT {_BASE_COLUMNS}, account, effective_from AS cards_from
FROM fact_transactions t JOIN card_history c ON t.card_num = {_NORMALIZED_CARD_NUM}
"""

TRANSACTION_TERMINALS = f"""
SELECT {_BASE_COLUMNS}, terminal, terminal_city, effective_from AS terminals_from
FROM fact_transactions t JOIN terminal_history ON terminal = terminal_id
"""

CARD_HOLDERS = f"""
SELECT {_NORMALIZED_CARD_NUM} AS card_num, account, valid_to, client_id, passport_num
FROM card_history c JOIN account_history USING (account) JOIN client_history ON client = client_id
"""

CLIENT_BLACKLIST_ENTRIES = """
SELECT client_id, effective_from, passport_num, entry_dt
FROM client_history LEFT JOIN fact_blacklist USING (passport_num)
"""


def _features_sql(columns: str) -> str:
    return f"SELECT {_BASE_COLUMNS}, {columns} FROM ({enriched_sql(LATEST_TRANSACTIONS)}) t"


GAPS_TO_NEXT = _features_sql("gap_next_s")
NEXT_CITIES = _features_sql("terminal_city, next_city")
FOUR_TRANSACTION_SPANS = _features_sql("span_three_s")
PREVIOUS_RESULTS = _features_sql("oper_result, result_back1, result_back2")
PREVIOUS_AMOUNTS = _features_sql("amt, amt_back1, amt_back2")
GUESS_FLAGS = _features_sql("guess_flag")
CLIENT_SEQUENCES = _features_sql("client_id, client_seq")

FIRST_ROWS_WITH_INVALID_DOCUMENTS = f"""
{_features_sql("valid_to, entry_dt, passport_valid_to")} WHERE client_seq = 1
AND (trans_date > valid_to OR trans_date > entry_dt OR trans_date > passport_valid_to)
"""

_EVENTS = f"({events_sql(LATEST_TRANSACTIONS)}) t"

FLAGGED_TRANSACTIONS = f"SELECT {_BASE_COLUMNS}, event_type FROM {_EVENTS}"
EVENT_CONTACTS = (
    f"SELECT trans_id, event_dt, passport_num, fio, phone, event_type FROM {_EVENTS}"
)
UNREPORTED_EVENTS = f"{FLAGGED_TRANSACTIONS} WHERE trans_date > {mark('rep_fraud')}"

REPORTING_DELAYS = f"""
SELECT *, date_diff('second', trans_date, {REPORT_TIME}) AS delay_s FROM ({FLAGGED_TRANSACTIONS})
"""

LATEST_EVENT_TIME = f"SELECT max(event_dt) AS latest_event_dt FROM {_EVENTS}"

WATERMARKS_AFTER_REPORT = f"""
SELECT 'rep_fraud' AS table_name, greatest(latest_event_dt, {mark("rep_fraud")}) AS last_update_dt
FROM ({LATEST_EVENT_TIME})
UNION ALL SELECT 'rep_fraud_run', {REPORT_TIME}
"""
