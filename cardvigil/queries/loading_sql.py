"""DuckDB SQL equivalents of the ``loading`` queries, over views named after the export's tables.

DuckDB can't open XLSX files, so workbook queries read an additional view, ``sheet_cells``, with
``file_name``, ``row_no`` (null for an unreadable file), cells ``a`` to ``d`` and ``a_is_number``.
"""

from __future__ import annotations

from collections.abc import Iterable

from cardvigil.model import (
    ACCOUNTS,
    BANK_DIMENSIONS,
    CARDS,
    CLIENTS,
    TRANSACTIONS,
    Dimension,
)

OPEN_END = "TIMESTAMP '9999-12-31'"
IS_OPEN = f"effective_to = {OPEN_END}"
IS_ACTIVE = f"{IS_OPEN} AND deleted_flg = 'N'"
NEXT_LOAD_TIME = "TIMESTAMP '2024-03-31 10:00:00'"
ONE_SECOND = "INTERVAL 1 SECOND"
TRANSACTION_COLUMNS = ", ".join(TRANSACTIONS.columns)


def mark(table: str) -> str:
    return f"""(SELECT coalesce(max(last_update_dt), TIMESTAMP '1890-01-01') FROM load_marks
                WHERE schema_name = 'dwh' AND table_name = '{table}')"""


def with_end_as_string(sql: str) -> str:
    formatted_end = "strftime(effective_to, '%Y-%m-%d %H:%M:%S')"
    return f"SELECT * REPLACE ({formatted_end} AS effective_to) FROM ({sql})"


def union_all(statements: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def _feed_files_sql(feed: str, table: str) -> str:
    return f"""
    SELECT file_name, '{feed}' AS feed, regexp_extract(file_name, '[0-9]+') AS digits,
           'archive/' || file_name || '.backup' IN (SELECT file_name FROM {table}) AS archived
    FROM (SELECT DISTINCT file_name FROM {table}) WHERE starts_with(file_name, '{feed}')"""


_FEED_TABLES = {
    "transactions": "transaction_lines",
    "terminals": "feed_workbooks",
    "passport_blacklist": "feed_workbooks",
}

FILE_MANIFEST = f"""
SELECT *, file_status = 'pending' AND file_date = min(file_date) OVER
          (PARTITION BY feed, file_status) AS is_next
FROM (
    SELECT file_name, feed,
           CASE WHEN length(digits) = 8 THEN try_strptime(digits, '%d%m%Y')::DATE END AS file_date,
           CASE WHEN file_date IS NULL THEN 'undated' WHEN archived THEN 'loaded'
                ELSE 'pending' END AS file_status
    FROM ({union_all(_feed_files_sql(*pair) for pair in _FEED_TABLES.items())}))
"""

PENDING_FILES = f"""
SELECT file_name, feed, file_date FROM ({FILE_MANIFEST}) WHERE file_status = 'pending'
"""


def validate_lines_sql(lines_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (f),
           nullif(f[2], '') AS time_text, nullif(f[3], '') AS amount_text,
           nullif(f[1], '') AS trans_id,
           CASE WHEN strftime(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[2]
                THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS trans_date,
           nullif(f[4], '') AS card_num, nullif(f[5], '') AS oper_type,
           CASE WHEN regexp_full_match(f[3], '-?[0-9]+([,.][0-9]+)?')
                THEN try_cast(replace(f[3], ',', '.') AS DECIMAL(10, 2)) END AS amt,
           nullif(f[6], '') AS oper_result, nullif(f[7], '') AS terminal,
           CASE WHEN len(f) <> 7 THEN 'field_count'
                WHEN f[2] <> '' AND trans_date IS NULL THEN 'bad_time'
                WHEN f[3] <> '' AND amt IS NULL THEN 'bad_amount'
                WHEN length(f[1]) > 15 OR length(f[4]) > 19 OR length(f[5]) > 10
                     OR length(f[6]) > 10 OR length(f[7]) > 8 THEN 'too_long' END AS reason
    FROM (SELECT *, string_split(line, ';') AS f FROM ({lines_sql}))"""


VALIDATED_LINES = validate_lines_sql(f"""
SELECT file_name, line_no, file_date, line
FROM transaction_lines JOIN ({PENDING_FILES}) USING (file_name)
WHERE line_no <> 1 AND feed = 'transactions'
""")

VALID_LINES = f"""
SELECT file_name, line_no, file_date, {TRANSACTION_COLUMNS}
FROM ({VALIDATED_LINES}) WHERE reason IS NULL
"""

INVALID_LINES = f"""
SELECT file_name, line_no, reason, line FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL
"""


def oldest_pending_date_sql(feed: str) -> str:
    return f"(SELECT min(file_date) FROM ({PENDING_FILES}) WHERE feed = '{feed}')"


OLDEST_TRANSACTIONS = f"""
SELECT {TRANSACTION_COLUMNS} FROM ({VALID_LINES}) WHERE file_date = {oldest_pending_date_sql("transactions")}
"""


def rows_to_append_sql(incoming_sql: str, table: str, key: str, columns: str) -> str:
    return f"""
    WITH incoming AS ({incoming_sql})
    SELECT {columns} FROM incoming i
    WHERE NOT EXISTS (FROM {table} s WHERE s.{key} = i.{key})
      AND NOT EXISTS (FROM incoming e WHERE e.{key} = i.{key} AND e.file_date < i.file_date)"""


APPENDED_TRANSACTIONS = rows_to_append_sql(
    VALID_LINES, "fact_transactions", "trans_id", f"{TRANSACTION_COLUMNS}, file_date"
)

TERMINAL_ROWS = f"""
SELECT file_name, row_no, a AS terminal_id, b AS terminal_type, c AS terminal_city,
       d AS terminal_address, file_date::TIMESTAMP AS update_dt
FROM sheet_cells JOIN ({PENDING_FILES}) USING (file_name)
WHERE feed = 'terminals' AND row_no > 1 AND coalesce(a, b, c, d) IS NOT NULL
"""

BLACKLIST_ROWS = f"""
SELECT file_name, row_no, file_date, b AS passport_num,
       CASE WHEN a_is_number THEN (DATE '1899-12-30' + try_cast(a AS INTEGER))::TIMESTAMP
            WHEN strftime(try_strptime(a, '%Y-%m-%d'), '%Y-%m-%d') = a
            THEN try_strptime(a, '%Y-%m-%d') END AS entry_dt
FROM sheet_cells JOIN ({PENDING_FILES}) USING (file_name)
WHERE feed = 'passport_blacklist' AND row_no > 1 AND entry_dt IS NOT NULL
"""

APPENDED_BLACKLIST = rows_to_append_sql(
    BLACKLIST_ROWS,
    "fact_blacklist",
    "passport_num",
    "passport_num, entry_dt, file_date",
)

LOADED_BLACKLIST = f"FROM fact_blacklist UNION ALL BY NAME FROM ({APPENDED_BLACKLIST})"


def staged_changes_sql(dimension: Dimension) -> str:
    return f"""
    SELECT {", ".join(dimension.columns)}, coalesce(b.update_dt, create_dt) AS update_dt
    FROM bank_{dimension.name} b WHERE coalesce(b.update_dt, create_dt) > {mark(dimension.name)}"""


STAGED_CHANGES = union_all(
    f"SELECT '{d.name}' AS source_name, {d.key} AS row_key, update_dt FROM ({staged_changes_sql(d)})"
    for d in BANK_DIMENSIONS
)


def desc_nulls_last_sql(*columns: str) -> str:
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def new_versions(
    dimension: Dimension, batch_sql: str, source_sql: str, run_time: str
) -> str:
    """Build SQL for a merge's new versions; ``had_version`` flags keys that had an open version."""
    key = dimension.key
    attributes = dimension.attributes
    has_changed = " OR ".join(
        f"b.{name} IS DISTINCT FROM c.{name}" for name in attributes
    )
    return f"""
    WITH c AS (
        FROM {dimension.table} WHERE {IS_OPEN} AND {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key}
            ORDER BY {desc_nulls_last_sql("effective_from", *attributes, "deleted_flg")}) = 1),
    b AS (
        FROM ({batch_sql}) WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key}
            ORDER BY {desc_nulls_last_sql("update_dt", *attributes)}) = 1)
    SELECT {", ".join(f"b.{name}" for name in dimension.columns)},
           CASE WHEN c.deleted_flg = 'Y' THEN greatest(update_dt, c.effective_from + {ONE_SECOND})
                ELSE update_dt END AS effective_from,
           {OPEN_END} AS effective_to, 'N' AS deleted_flg, c.{key} IS NOT NULL AS had_version
    FROM b LEFT JOIN c ON b.{key} = c.{key}
    WHERE c.{key} IS NULL OR c.deleted_flg = 'Y' OR (c.effective_from < update_dt AND ({has_changed}))
    UNION ALL
    SELECT {", ".join(dimension.columns)}, greatest({run_time}, effective_from + {ONE_SECOND}),
           {OPEN_END}, 'Y', true
    FROM c WHERE deleted_flg = 'N' AND NOT EXISTS (FROM ({source_sql}) s WHERE s.{key} = c.{key})"""


def bank_versions_sql(dimension: Dimension, run_time: str = NEXT_LOAD_TIME) -> str:
    source_sql = f"FROM bank_{dimension.name}"
    return new_versions(dimension, staged_changes_sql(dimension), source_sql, run_time)


def merged_history_sql(dimension: Dimension, versions_sql: str) -> str:
    return f"""
    WITH n AS ({versions_sql})
    SELECT h.* REPLACE (CASE WHEN h.{IS_OPEN} AND n.effective_from IS NOT NULL
        THEN n.effective_from - {ONE_SECOND} ELSE h.effective_to END AS effective_to)
    FROM {dimension.table} h LEFT JOIN n ON h.{dimension.key} = n.{dimension.key}
    UNION ALL SELECT * EXCLUDE (had_version) FROM n"""


MERGED_CARDS = with_end_as_string(merged_history_sql(CARDS, bank_versions_sql(CARDS)))
MERGED_ACCOUNTS = with_end_as_string(
    merged_history_sql(ACCOUNTS, bank_versions_sql(ACCOUNTS))
)
MERGED_CLIENTS = with_end_as_string(
    merged_history_sql(CLIENTS, bank_versions_sql(CLIENTS))
)

ADVANCED_WATERMARKS = union_all(
    f"""SELECT '{d.name}' AS table_name, {mark(d.name)} AS old_mark, staged_rows, staged_max,
               history_max, coalesce(staged_max, history_max) AS latest_known,
               coalesce(staged_max, {mark(d.name)}) AS new_mark
        FROM (SELECT count(*) AS staged_rows, max(update_dt) AS staged_max,
                     (SELECT max(effective_from) FROM {d.table}) AS history_max
              FROM ({staged_changes_sql(d)}))"""
    for d in BANK_DIMENSIONS
)

CONTROL_TOTALS = """
SELECT trans_date::DATE AS trans_day, count(*) AS row_count,
       count(DISTINCT trans_id) AS distinct_ids, sum(amt)::DECIMAL(20, 2) AS amt_total,
       min(trans_date) AS first_dt, max(trans_date) AS last_dt
FROM fact_transactions GROUP BY ALL
"""
