"""DuckDB SQL equivalents of the ``late_arrivals`` queries expressible as a single statement."""

from __future__ import annotations

from cardvigil.model import TRANSACTIONS
from cardvigil.queries.loading_sql import (
    APPENDED_TRANSACTIONS,
    INVALID_LINES,
    validate_lines_sql,
)

_LINES_AFTER_REPAIR = f"""
SELECT file_name, line_no, coalesce(r.line, q.line) AS line, r.line IS NOT NULL AS repaired
FROM ({INVALID_LINES}) q LEFT JOIN repaired_lines r USING (file_name, line_no)
QUALIFY row_number() OVER (PARTITION BY file_name, line_no
                           ORDER BY received_dt DESC, r.line DESC) = 1
"""

REPAIR_OUTCOMES = f"""
WITH stored AS (
    SELECT trans_id FROM fact_transactions UNION SELECT trans_id FROM ({APPENDED_TRANSACTIONS}))
SELECT file_name, line_no,
       CASE WHEN NOT repaired THEN 'unrepaired' WHEN reason IS NOT NULL THEN 'still_invalid'
            WHEN trans_id IN (FROM stored) THEN 'already_stored' ELSE 'loaded' END AS outcome,
       reason, {", ".join(f"if(reason IS NULL, {c}, NULL) AS {c}" for c in TRANSACTIONS.columns)}
FROM ({validate_lines_sql(_LINES_AFTER_REPAIR)})
"""
