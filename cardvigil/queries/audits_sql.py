"""DuckDB SQL equivalents of the ``audits`` queries."""

from __future__ import annotations

from cardvigil.model import (
    BANK_DIMENSIONS,
    CLIENTS,
    DIMENSIONS,
    TRANSACTIONS,
    Dimension,
)
from cardvigil.queries.loading_sql import (
    VALIDATED_LINES,
    IS_ACTIVE,
    IS_OPEN,
    OPEN_END,
    PENDING_FILES,
    ONE_SECOND,
    desc_nulls_last_sql,
    mark,
    union_all,
    with_end_as_string,
)

NULL_AWARE_DELETED_KEYS = union_all(
    f"""SELECT '{d.name}' AS source_name, {d.key} AS row_key, effective_from FROM {d.table}
        WHERE {IS_ACTIVE} AND {d.key} NOT IN (SELECT {d.key} FROM bank_{d.name})"""
    for d in BANK_DIMENSIONS
)


def _drift_sql(dimension: Dimension) -> str:
    key = dimension.key
    columns = ", ".join(dimension.columns)
    source_sql = f"SELECT {columns} FROM bank_{dimension.name}"
    active_sql = f"SELECT {columns} FROM {dimension.table} WHERE {IS_ACTIVE}"
    return f"""
    SELECT '{dimension.name}' AS source_name, row_key,
           CASE WHEN live_rows = 0 THEN 'source_only' WHEN source_rows = 0 THEN 'history_only'
                ELSE 'differs' END AS finding, source_rows, live_rows, will_extract
    FROM (SELECT row_key, (SELECT count(*) FROM ({source_sql}) WHERE {key} = row_key) AS source_rows,
                 (SELECT count(*) FROM ({active_sql}) WHERE {key} = row_key) AS live_rows,
                 EXISTS (FROM bank_{dimension.name} WHERE {key} = row_key AND
                         coalesce(update_dt, create_dt) > {mark(dimension.name)}) AS will_extract
          FROM (SELECT DISTINCT {key} AS row_key
                FROM (({source_sql} EXCEPT {active_sql}) UNION ({active_sql} EXCEPT {source_sql}))))
    WHERE row_key IS NOT NULL"""


SOURCE_DRIFT = union_all(map(_drift_sql, BANK_DIMENSIONS))

INTEGRITY_VIOLATIONS = union_all(
    f"""SELECT '{d.table}' AS history_table, {d.key} AS row_key, count(*) AS versions,
               count(*) FILTER ({IS_OPEN}) AS open_versions,
               count(*) FILTER (effective_to < effective_from) AS inverted_rows,
               count(*) FILTER (effective_from > last_end + {ONE_SECOND}) AS gap_rows,
               count(*) FILTER (effective_from <= last_end) AS overlap_rows
        FROM (SELECT *, lag(effective_to) OVER (PARTITION BY {d.key}
                        ORDER BY effective_from, effective_to) AS last_end FROM {d.table})
        GROUP BY ALL HAVING row_key IS NULL OR open_versions <> 1
                         OR inverted_rows > 0 OR gap_rows > 0 OR overlap_rows > 0"""
    for d in DIMENSIONS
)

_TRACKED_COLUMNS = [*CLIENTS.attributes, "deleted_flg"]

REPAIRED_CLIENTS = with_end_as_string(f"""
SELECT * REPLACE (coalesce(lead(effective_from) OVER
           (PARTITION BY client_id ORDER BY effective_from) - {ONE_SECOND}, {OPEN_END}) AS effective_to)
FROM (FROM (FROM client_history WHERE client_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY client_id, effective_from
                ORDER BY {desc_nulls_last_sql("deleted_flg", *CLIENTS.attributes)}) = 1)
      WINDOW chain AS (PARTITION BY client_id ORDER BY effective_from)
      QUALIFY {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER chain" for name in _TRACKED_COLUMNS)})
""")

CLIENT_CHANGES = union_all(
    f"""SELECT client_id, effective_from AS changed_dt, '{name}' AS column_name,
               (lag({name}) OVER chain)::VARCHAR AS old_value, {name}::VARCHAR AS new_value
        FROM client_history WHERE client_id IS NOT NULL
        WINDOW chain AS (PARTITION BY client_id ORDER BY effective_from, effective_to,
                         {" NULLS FIRST, ".join(_TRACKED_COLUMNS)})
        QUALIFY row_number() OVER chain > 1 AND old_value IS DISTINCT FROM new_value"""
    for name in _TRACKED_COLUMNS
)

_CARDS = "SELECT nullif(rtrim(card_num, ' '), '') FROM card_history"
_WITH_ACCOUNT = f"{_CARDS} JOIN account_history USING (account)"
_WITH_CLIENT = f"{_WITH_ACCOUNT} JOIN client_history ON client = client_id"

ORPHAN_COUNTS = f"""
SELECT trans_day, link_status, count(*) AS transactions, count(DISTINCT card_num) AS cards,
       coalesce(sum(amt), 0)::DECIMAL(20, 2) AS amt_total
FROM (SELECT *, trans_date::DATE AS trans_day,
             CASE WHEN (card_num IN ({_CARDS})) IS NOT TRUE THEN 'no_card'
                  WHEN (card_num IN ({_WITH_ACCOUNT})) IS NOT TRUE THEN 'no_account'
                  WHEN (card_num IN ({_WITH_CLIENT})) IS NOT TRUE THEN 'no_client'
                  WHEN terminal IN (SELECT terminal_id FROM terminal_history) THEN 'linked'
                  ELSE 'no_terminal' END AS link_status
      FROM fact_transactions)
GROUP BY ALL
"""

_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in TRANSACTIONS.attributes
)

DUPLICATE_IDS = f"""
SELECT trans_id, count(*) AS copies, count(DISTINCT t) AS variants,
       concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing, min(amt) AS min_amt, max(amt) AS max_amt
FROM fact_transactions t WHERE trans_id IS NOT NULL GROUP BY ALL HAVING copies > 1
"""

_SAME_ROW = " AND ".join(
    f"s.{c} IS NOT DISTINCT FROM l.{c}" for c in TRANSACTIONS.attributes
)
_STORED_MATCHES = (
    "FROM fact_transactions s WHERE reason IS NULL AND s.trans_id = l.trans_id"
)

DELIVERY_QUALITY = f"""
SELECT f.file_name, f.file_date, count(line_no) AS data_lines, count(reason) AS invalid_lines,
       count(*) FILTER (days_late > 0) AS late_rows,
       greatest(max(days_late), 0)::INT AS max_days_late,
       count(*) FILTER (same) AS resent_same, count(*) FILTER (known AND NOT same) AS resent_altered
FROM ({PENDING_FILES}) f LEFT JOIN (
    SELECT *, CASE WHEN reason IS NULL THEN file_date - trans_date::DATE END AS days_late,
           EXISTS ({_STORED_MATCHES}) AS known, EXISTS ({_STORED_MATCHES} AND {_SAME_ROW}) AS same
    FROM ({VALIDATED_LINES}) l) USING (file_name)
WHERE feed = 'transactions' GROUP BY ALL
"""
