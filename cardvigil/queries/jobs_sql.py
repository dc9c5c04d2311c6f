"""DuckDB SQL equivalents of the report jobs."""

from __future__ import annotations

from cardvigil.queries.fraud_sql import (
    ALL_TRANSACTIONS,
    LATEST_DAY,
    LATEST_DAY_REPORT,
    report,
)
from cardvigil.queries.loading_sql import (
    APPENDED_TRANSACTIONS,
    TRANSACTION_COLUMNS,
    mark,
)

NEW_EVENTS = f"SELECT * FROM ({LATEST_DAY_REPORT}) WHERE event_dt > {mark('rep_fraud')}"

MART_SUMMARY = f"""
SELECT event_type, count(*) AS events, count(DISTINCT passport_num) AS passports,
       min(event_dt) AS first_event_dt, max(event_dt) AS last_event_dt,
       max(max(event_dt)) OVER () AS mark
FROM ({NEW_EVENTS}) GROUP BY event_type
"""

ALL_DAYS_REPORT = report(ALL_TRANSACTIONS)

_AFTER_LOAD = f"{ALL_TRANSACTIONS} UNION ALL SELECT {TRANSACTION_COLUMNS} FROM ({APPENDED_TRANSACTIONS})"

LATE_ROW_CORRECTIONS = f"""
SELECT event_dt, passport_num, event_type,
       count(*) FILTER (NOT loaded) AS events_before, count(*) FILTER (loaded) AS events_after
FROM (SELECT *, false AS loaded FROM ({ALL_DAYS_REPORT})
      UNION ALL SELECT *, true FROM ({report(_AFTER_LOAD)}))
WHERE event_dt::DATE <= {LATEST_DAY}
GROUP BY ALL HAVING events_before <> events_after
"""
