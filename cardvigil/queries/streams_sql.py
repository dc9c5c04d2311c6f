"""DuckDB SQL batch equivalents of the final results of the ``streams`` queries."""

from __future__ import annotations

from cardvigil.model import ACCOUNTS
from cardvigil.queries.fraud_sql import (
    DOCUMENT_BREACHES,
    CARD_LOCATIONS,
    SUCCESS_AMT,
    reject_chains_sql,
)
from cardvigil.queries.loading_sql import (
    BLACKLIST_ROWS,
    IS_ACTIVE,
    OPEN_END,
    ONE_SECOND,
    desc_nulls_last_sql,
    staged_changes_sql,
    with_end_as_string,
)

CITY_HOPS = f"""
SELECT *, lead(trans_date) OVER card AS next_dt, lead(terminal_city) OVER card AS next_city
FROM ({CARD_LOCATIONS})
WINDOW card AS (PARTITION BY card_num ORDER BY trans_date, terminal_city)
QUALIFY next_city <> terminal_city AND next_dt < trans_date + INTERVAL 1 HOUR
"""

GUESSING_ALERTS = f"SELECT * EXCLUDE (place, rejects) FROM ({reject_chains_sql(1200)}) WHERE rejects = 3"

DOCUMENT_ALERTS = f"""
SELECT client_id, trans_date::DATE AS event_day, reason AS event_type, min(trans_date) AS event_dt
FROM ({DOCUMENT_BREACHES}) GROUP BY ALL
"""

REJECT_WINDOWS = """
SELECT terminal, window_start, count(*) AS operations,
       count(*) FILTER (oper_result = 'REJECT') AS rejects,
       coalesce(sum(amt) FILTER (oper_result = 'REJECT'), 0)::DECIMAL(20, 2) AS rejected_amt
FROM (SELECT *, time_bucket(INTERVAL 20 MINUTE, trans_date) - to_minutes(unnest([0, 20, 40]))
                AS window_start
      FROM fact_transactions WHERE terminal IS NOT NULL AND trans_date IS NOT NULL)
GROUP BY ALL HAVING rejects >= 3 AND 2 * rejects >= operations
"""

CARD_BURSTS = f"""
SELECT card_num, min(trans_date) AS first_dt, max(trans_date) AS last_dt, count(*) AS operations,
       count(*) FILTER (oper_result = 'REJECT') AS rejects, {SUCCESS_AMT} AS success_amt
FROM (SELECT *, count(*) FILTER (pause >= 1200)
                OVER (PARTITION BY card_num ORDER BY trans_date) AS burst
      FROM (SELECT *, date_diff('second', lag(trans_date)
                      OVER (PARTITION BY card_num ORDER BY trans_date), trans_date) AS pause
            FROM fact_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL))
GROUP BY card_num, burst HAVING operations >= 4
"""

NEW_PASSPORTS = f"""
SELECT passport_num, file_date AS first_file_date, entry_dt,
       (SELECT count(DISTINCT client_id) FROM client_history c
        WHERE c.passport_num = r.passport_num AND {IS_ACTIVE}) AS live_clients
FROM ({BLACKLIST_ROWS}) r ANTI JOIN fact_blacklist USING (passport_num)
WHERE passport_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY passport_num ORDER BY file_date, entry_dt) = 1
"""

STREAMED_ACCOUNT_VERSIONS = with_end_as_string(f"""
WITH kept AS (
    FROM ({staged_changes_sql(ACCOUNTS)}) c WHERE account IS NOT NULL AND NOT EXISTS
        (FROM account_history h WHERE h.account = c.account AND effective_from >= update_dt)
    QUALIFY row_number() OVER
        (PARTITION BY account, update_dt ORDER BY {desc_nulls_last_sql("valid_to", "client")}) = 1),
compared AS (
    SELECT *, row_number() OVER chain = 1 AS is_first,
           valid_to IS DISTINCT FROM lag(valid_to) OVER chain
           OR client IS DISTINCT FROM lag(client) OVER chain AS is_edit
    FROM kept WINDOW chain AS (PARTITION BY account ORDER BY update_dt))
SELECT account, valid_to, client, update_dt AS effective_from,
       coalesce(lead(update_dt) OVER (PARTITION BY account ORDER BY update_dt) - {ONE_SECOND},
                {OPEN_END}) AS effective_to
FROM compared c
WHERE CASE WHEN is_first THEN NOT EXISTS (
    FROM (FROM account_history WHERE {IS_ACTIVE}) h WHERE h.account = c.account
    AND h.valid_to IS NOT DISTINCT FROM c.valid_to AND h.client IS NOT DISTINCT FROM c.client)
    ELSE is_edit END
""")
