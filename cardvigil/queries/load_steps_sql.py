"""DuckDB SQL equivalents of the ``load_steps`` queries."""

from __future__ import annotations

from cardvigil.model import BANK_DIMENSIONS, CLIENTS
from cardvigil.queries.loading_sql import (
    ADVANCED_WATERMARKS,
    APPENDED_TRANSACTIONS,
    VALIDATED_LINES,
    FILE_MANIFEST,
    IS_ACTIVE,
    PENDING_FILES,
    ONE_SECOND,
    TRANSACTION_COLUMNS,
    VALID_LINES,
    rows_to_append_sql,
    bank_versions_sql,
    desc_nulls_last_sql,
    staged_changes_sql,
    union_all,
    with_end_as_string,
)

FILE_DATES = f"SELECT file_name, file_date FROM ({FILE_MANIFEST})"

DELIVERY_CALENDAR = f"""
SELECT feed, strftime(file_date, '%Y-%m-%d') AS iso_date, count(*) AS files
FROM ({FILE_MANIFEST}) GROUP BY ALL
"""

NEXT_FILES = f"{PENDING_FILES} AND is_next"
DEFERRED_FILES = f"{PENDING_FILES} AND NOT is_next"

_TIME_PARSE_ATTEMPTS = ", ".join(
    f"""CASE WHEN strftime(try_strptime(time_text, '{fmt}'), '{fmt}') = time_text
             THEN try_strptime(time_text, '{fmt}') END"""
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%d.%m.%Y %H:%M:%S", "%d.%m.%Y")
)

PARSED_TIMES = f"""
SELECT file_name, line_no, time_text, trans_date, coalesce({_TIME_PARSE_ATTEMPTS}) AS lenient_time
FROM ({VALIDATED_LINES})
"""

PARSED_AMOUNTS = f"SELECT file_name, line_no, amount_text, amt FROM ({VALIDATED_LINES})"

LAST_STAGED_BATCH = f"""
SELECT {TRANSACTION_COLUMNS}, file_date FROM ({VALID_LINES})
WHERE file_date = (SELECT max(file_date) FROM ({PENDING_FILES}) WHERE feed = 'transactions')
"""

NEW_TRANSACTIONS = rows_to_append_sql(VALID_LINES, "fact_transactions", "trans_id", "*")

GROWTH_BY_DAY = f"""
SELECT trans_date::DATE AS trans_day, count(*) AS row_count, count(file_date) AS rows_added,
       coalesce(sum(amt) FILTER (file_date IS NOT NULL), 0)::DECIMAL(20, 2) AS amt_added
FROM (FROM fact_transactions UNION ALL BY NAME FROM ({APPENDED_TRANSACTIONS}))
GROUP BY ALL
"""

SOURCE_KEYS = union_all(
    f"SELECT '{d.name}' AS source_name, {d.key} AS row_key FROM bank_{d.name}"
    for d in BANK_DIMENSIONS
)

CHANGE_TIMES = union_all(
    f"""SELECT '{d.name}' AS source_name, {d.key} AS row_key,
               coalesce(update_dt, create_dt) AS changed FROM bank_{d.name}"""
    for d in BANK_DIMENSIONS
)

LATEST_CHANGES = f"""
SELECT table_name AS source_name, staged_rows, staged_max, history_max, latest_known
FROM ({ADVANCED_WATERMARKS})
"""

DELETED_KEYS = union_all(
    f"""SELECT '{d.name}' AS source_name, {d.key} AS row_key, effective_from FROM {d.table} h
        WHERE {IS_ACTIVE} AND NOT EXISTS (FROM bank_{d.name} b WHERE b.{d.key} = h.{d.key})"""
    for d in BANK_DIMENSIONS
)

MERGE_DECISIONS = union_all(f"""SELECT '{d.name}' AS source_name, {d.key} AS row_key,
               CASE deleted_flg WHEN 'N' THEN effective_from END AS opened_at,
               CASE deleted_flg WHEN 'Y' THEN effective_from END AS deleted_at
        FROM ({bank_versions_sql(d)})""" for d in BANK_DIMENSIONS)

VERSION_ENDS = f"""
SELECT source_name, row_key, coalesce(opened_at, deleted_at) AS next_start,
       next_start - {ONE_SECOND} AS previous_end
FROM ({MERGE_DECISIONS})
"""

WATERMARKS_AFTER_LOAD = f"""
SELECT table_name, max(last_update_dt) AS last_update_dt
FROM (SELECT table_name, last_update_dt FROM load_marks WHERE schema_name = 'dwh'
      UNION ALL SELECT table_name, staged_max FROM ({ADVANCED_WATERMARKS}) WHERE staged_rows > 0)
WHERE table_name IN ('cards', 'accounts', 'clients') GROUP BY ALL
"""

CHANGED_CLIENTS = staged_changes_sql(CLIENTS)
LIVE_CLIENTS = f"SELECT * EXCLUDE (effective_to, deleted_flg) FROM client_history WHERE {IS_ACTIVE}"


def _latest_per_client_sql(sql: str, time_column: str) -> str:
    return f"""(FROM ({sql}) WHERE client_id IS NOT NULL QUALIFY row_number() OVER
        (PARTITION BY client_id ORDER BY {desc_nulls_last_sql(time_column, *CLIENTS.attributes)}) = 1)"""


_INCOMING = f"{_latest_per_client_sql(CHANGED_CLIENTS, 'update_dt')} i"
_CURRENT = (
    f"{_latest_per_client_sql(LIVE_CLIENTS, 'effective_from')} c USING (client_id)"
)
_DIFFERS = " OR ".join(
    f"i.{name} IS DISTINCT FROM c.{name}" for name in CLIENTS.attributes
)

CLIENT_COVERAGE = f"""
SELECT client_id, update_dt, effective_from FROM {_INCOMING} FULL JOIN {_CURRENT}
"""

MATCHED_CLIENTS = (
    f"SELECT client_id, {_DIFFERS} AS differs FROM {_INCOMING} JOIN {_CURRENT}"
)

UPDATED_CLIENTS = f"""
SELECT client_id, update_dt, i.* EXCLUDE (client_id, update_dt)
FROM {_INCOMING} JOIN {_CURRENT} WHERE {_DIFFERS}
"""


def _client_versions_sql(condition: str) -> str:
    versions_sql = f"SELECT * EXCLUDE (had_version) FROM ({bank_versions_sql(CLIENTS)}) WHERE {condition}"
    return with_end_as_string(versions_sql)


NEXT_CLIENT_VERSIONS = _client_versions_sql("deleted_flg = 'N' AND had_version")
FIRST_CLIENT_VERSIONS = _client_versions_sql("NOT had_version")
CLIENT_TOMBSTONES = _client_versions_sql("deleted_flg = 'Y'")


def _closed_client_versions_sql(deleted_flag: str) -> str:
    return f"""
    SELECT h.* REPLACE (n.effective_from - {ONE_SECOND} AS effective_to)
    FROM (FROM client_history WHERE {IS_ACTIVE}) h JOIN ({bank_versions_sql(CLIENTS)}) n
      ON h.client_id = n.client_id AND n.deleted_flg = '{deleted_flag}'"""


CLIENT_VERSIONS_CLOSED_BY_UPDATES = _closed_client_versions_sql("N")
CLIENT_VERSIONS_CLOSED_BY_DELETES = _closed_client_versions_sql("Y")
