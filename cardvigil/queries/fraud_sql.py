"""DuckDB SQL equivalents of the ``fraud`` queries, using plain joins and per-card windows."""

from __future__ import annotations

from cardvigil.model import ACCOUNTS, CARDS, CLIENTS, TERMINALS, TRANSACTIONS
from cardvigil.queries.loading_sql import desc_nulls_last_sql, union_all

REPORT_TIME = "TIMESTAMP '2024-03-30 10:05:00'"
LATEST_DAY = "(SELECT max(trans_date)::DATE FROM fact_transactions)"
LATEST_TRANSACTIONS = (
    f"SELECT * FROM fact_transactions WHERE trans_date::DATE = {LATEST_DAY}"
)
ALL_TRANSACTIONS = "SELECT * FROM fact_transactions"
FULL_NAME = " || ' ' || ".join(
    f"coalesce({part}, '')" for part in ("last_name", "first_name", "patronymic")
)
SUCCESS_AMT = "coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(20, 2)"

_HISTORIES = {"c": CARDS, "a": ACCOUNTS, "p": CLIENTS, "m": TERMINALS}
_ROW_ORDER = [
    *[
        "t.trans_date",
        "t.trans_id",
        *[f"{alias}.effective_from" for alias in _HISTORIES],
    ],
    *[f"t.{name}" for name in TRANSACTIONS.columns],
    *[
        f"{alias}.{name}"
        for alias, d in _HISTORIES.items()
        for name in d.history_schema.names
    ],
    *["b.passport_num", "b.entry_dt"],
]


def _valid_version_condition(alias: str) -> str:
    return f"""{alias}.deleted_flg = 'N'
        AND t.trans_date BETWEEN {alias}.effective_from AND {alias}.effective_to"""


def enriched_sql(transactions_sql: str, as_of: bool = False) -> str:
    version_filter = (
        " AND ".join(map(_valid_version_condition, _HISTORIES)) if as_of else "true"
    )
    return f"""
    SELECT *, trans_date AS event_dt, {FULL_NAME} AS fio,
           date_diff('second', trans_date, lead(trans_date) OVER card) AS gap_next_s,
           lead(terminal_city) OVER card AS next_city,
           date_diff('second', lag(trans_date, 3) OVER card, trans_date) AS span_three_s,
           lag(amt, 1) OVER card AS amt_back1, lag(oper_result, 1) OVER card AS result_back1,
           lag(amt, 2) OVER card AS amt_back2, lag(oper_result, 2) OVER card AS result_back2,
           lag(amt, 3) OVER card AS amt_back3, lag(oper_result, 3) OVER card AS result_back3,
           coalesce(oper_result = 'SUCCESS' AND result_back1 = 'REJECT' AND result_back2 = 'REJECT'
                    AND amt < amt_back1 AND amt_back1 < amt_back2, false)::INTEGER AS guess_flag,
           row_number() OVER (PARTITION BY client_id, trans_date::DATE ORDER BY place) AS client_seq
    FROM (
        SELECT t.*, terminal_city, a.account, valid_to, client_id, last_name, first_name,
               patronymic, p.passport_num, passport_valid_to, phone, entry_dt,
               row_number() OVER (ORDER BY {" NULLS FIRST, ".join(_ROW_ORDER)} NULLS FIRST) AS place
        FROM ({transactions_sql}) t
        JOIN card_history c ON t.card_num = nullif(rtrim(c.card_num, ' '), '')
        JOIN account_history a ON c.account = a.account
        JOIN client_history p ON a.client = p.client_id
        JOIN terminal_history m ON t.terminal = m.terminal_id
        LEFT JOIN fact_blacklist b ON p.passport_num = b.passport_num
        WHERE t.trans_date IS NOT NULL AND coalesce({version_filter}, false))
    WINDOW card AS (PARTITION BY card_num, trans_date::DATE ORDER BY place)"""


_RULES = {
    "expired_contract": "client_seq = 1 AND trans_date > valid_to",
    "blocked_passport": "client_seq = 1 AND trans_date > entry_dt",
    "expired_passport": "client_seq = 1 AND trans_date > passport_valid_to",
    "transactions from different cities": "gap_next_s < 3600 AND next_city <> terminal_city",
    "trying to guess the balance": "guess_flag = 1 AND span_three_s < 1200",
}


def events_sql(transactions_sql: str, as_of: bool = False) -> str:
    flagged = union_all(
        f"SELECT *, '{event_type}' AS event_type FROM enriched WHERE {condition}"
        for event_type, condition in _RULES.items()
    )
    return f"WITH enriched AS MATERIALIZED ({enriched_sql(transactions_sql, as_of)}) {flagged}"


def report(
    transactions_sql: str, as_of: bool = False, report_time: str = REPORT_TIME
) -> str:
    return f"""SELECT event_dt, passport_num, fio, phone, event_type, {report_time} AS report_dt
               FROM ({events_sql(transactions_sql, as_of)})"""


def _flagged_sql(
    event_type: str, evidence_columns: str, leading_columns: str = ""
) -> str:
    return f"""SELECT {leading_columns} trans_id, event_dt, card_num, passport_num, fio, phone, {evidence_columns}
               FROM ({enriched_sql(LATEST_TRANSACTIONS)}) WHERE {_RULES[event_type]}"""


ENRICHED_LATEST_DAY = f"""
SELECT trans_id, trans_date, card_num, amt, oper_result, terminal, terminal_city, account, valid_to,
       client_id, last_name, first_name, patronymic, passport_num, passport_valid_to, phone,
       entry_dt, gap_next_s, next_city, span_three_s, guess_flag, client_seq
FROM ({enriched_sql(LATEST_TRANSACTIONS)})
"""

EXPIRED_CONTRACTS = _flagged_sql("expired_contract", "account, valid_to", "client_id,")
BLOCKED_PASSPORTS = _flagged_sql("blocked_passport", "entry_dt", "client_id,")
EXPIRED_PASSPORTS = _flagged_sql("expired_passport", "passport_valid_to", "client_id,")
CITY_CHANGES = _flagged_sql(
    "transactions from different cities", "terminal_city, next_city, gap_next_s"
)
BALANCE_GUESSES = _flagged_sql(
    "trying to guess the balance", "amt, amt_back1, amt_back2, span_three_s"
)
STRICT_BALANCE_GUESSES = (
    _flagged_sql("trying to guess the balance", "amt, amt_back3, span_three_s")
    + " AND result_back3 = 'REJECT' AND amt_back2 < amt_back3"
)

LATEST_DAY_REPORT = report(LATEST_TRANSACTIONS)
AS_OF_REPORT = report(LATEST_TRANSACTIONS, as_of=True)

VERSION_EFFECT = f"""
SELECT event_dt::DATE AS event_day, event_type,
       sum(a)::BIGINT AS events_all, sum(b)::BIGINT AS events_as_of,
       count(*) FILTER (b = 0) AS only_all, count(*) FILTER (a = 0) AS only_as_of
FROM (SELECT event_dt, passport_num, event_type, sum(a) AS a, sum(1 - a) AS b
      FROM (SELECT *, 1 AS a FROM ({report(ALL_TRANSACTIONS)})
            UNION ALL SELECT *, 0 FROM ({report(ALL_TRANSACTIONS, as_of=True)}))
      GROUP BY ALL)
GROUP BY ALL
"""

FRAUD_CASES = f"""
SELECT DISTINCT event_type, event_dt, trans_id, card_num, client_id, terminal, terminal_city, amt,
       oper_result
FROM ({events_sql(ALL_TRANSACTIONS, as_of=True)})
"""

EVENT_SUMMARY = f"""
SELECT CASE grouping(event_day, event_type, terminal_city)
       WHEN 0 THEN 'city' WHEN 1 THEN 'type' WHEN 3 THEN 'day' ELSE 'total' END AS grain,
       event_day, event_type, terminal_city, count(*) AS events,
       count(DISTINCT client_id) AS clients, count(DISTINCT card_num) AS cards,
       {SUCCESS_AMT} AS success_amt
FROM (SELECT *, event_dt::DATE AS event_day FROM ({FRAUD_CASES}))
GROUP BY ROLLUP (event_day, event_type, terminal_city) HAVING count(*) > 0
"""

ALERT_EPISODES = f"""
SELECT client_id, event_type, min(event_day) AS first_day, max(event_day) AS last_day,
       count(*) AS events, count(DISTINCT card_num) AS cards,
       row_number() OVER (PARTITION BY client_id, event_type ORDER BY island)::INT AS episode_no,
       max(event_day) = {LATEST_DAY} AS ongoing
FROM (SELECT *, event_dt::DATE AS event_day, event_dt::DATE - dense_rank() OVER
             (PARTITION BY client_id, event_type ORDER BY event_dt::DATE)::INT AS island
      FROM ({FRAUD_CASES}))
GROUP BY client_id, event_type, island
"""

TERMINAL_HOTSPOTS = f"""
SELECT terminal_city, terminal, row_number() OVER (PARTITION BY terminal_city
           ORDER BY cards DESC, events DESC, terminal)::INT AS city_rank,
       cards, events, last_event_dt
FROM (SELECT terminal_city, terminal, count(DISTINCT card_num) AS cards, count(*) AS events,
             max(event_dt) AS last_event_dt
      FROM ({FRAUD_CASES}) WHERE terminal_city IS NOT NULL
       AND event_type IN ('transactions from different cities', 'trying to guess the balance')
      GROUP BY ALL)
QUALIFY city_rank <= 5
"""


def _version_lookup_sql(
    transactions_sql: str, history_table: str, join_condition: str, **columns: str
) -> str:
    """Build an as-of left join that looks up each row's latest valid version in a lateral subquery."""
    return f"""
    SELECT * FROM ({transactions_sql}) t LEFT JOIN LATERAL (
        SELECT {", ".join(f"h.{column} AS {alias}" for alias, column in columns.items())}
        FROM {history_table} h WHERE {join_condition} AND {_valid_version_condition("h")}
        ORDER BY {desc_nulls_last_sql("h.effective_from", *[f"h.{c}" for c in columns.values()])}
        LIMIT 1) ON true"""


def with_terminal_city(transactions_sql: str) -> str:
    join_condition = "h.terminal_id = t.terminal"
    return _version_lookup_sql(
        transactions_sql,
        "terminal_history",
        join_condition,
        terminal_city="terminal_city",
    )


_WITH_CARD = _version_lookup_sql(
    ALL_TRANSACTIONS,
    "card_history",
    "nullif(rtrim(h.card_num, ' '), '') = t.card_num",
    account="account",
)
_WITH_ACCOUNT = _version_lookup_sql(
    _WITH_CARD,
    "account_history",
    "h.account = t.account",
    valid_to="valid_to",
    client_id="client",
)
_WITH_CLIENT = _version_lookup_sql(
    _WITH_ACCOUNT,
    "client_history",
    "h.client_id = t.client_id",
    passport_num="passport_num",
    passport_valid_to="passport_valid_to",
)

BLACKLISTED_DT = (
    "(SELECT min(entry_dt) FROM fact_blacklist b WHERE b.passport_num = p.passport_num)"
)

TRANSACTION_CONTEXT = f"SELECT *, {BLACKLISTED_DT} AS listed_dt FROM ({with_terminal_city(_WITH_CLIENT)}) p"

DOCUMENT_BREACHES = f"""
SELECT * FROM (
    SELECT *, unnest(['expired_contract', 'blocked_passport', 'expired_passport']) AS reason,
           unnest([valid_to, listed_dt, passport_valid_to]) AS limit_dt
    FROM ({TRANSACTION_CONTEXT}))
WHERE client_id IS NOT NULL AND trans_date > limit_dt
"""

DOCUMENT_EXPOSURE = f"""
SELECT client_id, reason, count(*) AS operations, count(DISTINCT card_num) AS cards,
       {SUCCESS_AMT} AS success_amt, min(trans_date) AS first_dt, max(trans_date) AS last_dt
FROM ({DOCUMENT_BREACHES}) GROUP BY ALL
"""

CARD_LOCATIONS = f"""
SELECT DISTINCT card_num, trans_date, terminal_city FROM ({with_terminal_city(ALL_TRANSACTIONS)})
WHERE card_num IS NOT NULL AND terminal_city IS NOT NULL
"""

MULTI_CITY_ACTIVITY = f"""
WITH seen AS MATERIALIZED (SELECT *, epoch(trans_date)::BIGINT AS at_second FROM ({CARD_LOCATIONS})),
nearby AS (SELECT *, at_second // 3600 + unnest([-1, 0, 1]) AS near_hour FROM seen)
SELECT s.card_num, s.trans_date, s.terminal_city,
       min(abs(s.at_second - o.at_second)) AS nearest_gap_s
FROM seen s JOIN nearby o ON s.card_num = o.card_num AND s.at_second // 3600 = o.near_hour
WHERE s.terminal_city <> o.terminal_city
GROUP BY ALL HAVING nearest_gap_s < 3600
"""

NUMBERED_OPERATIONS = """
SELECT *, row_number() OVER (PARTITION BY card_num ORDER BY trans_date, trans_id NULLS FIRST,
          oper_type NULLS FIRST, amt NULLS FIRST, oper_result NULLS FIRST,
          terminal NULLS FIRST) AS place
FROM (SELECT DISTINCT * FROM fact_transactions
      WHERE card_num IS NOT NULL AND trans_date IS NOT NULL)
"""


def reject_chains_sql(window_seconds: int) -> str:
    """Recursively trace the decreasing rejected attempts just before each success, one row per length."""
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED ({NUMBERED_OPERATIONS}),
    walk AS (
        SELECT card_num, place, trans_id, trans_date, amt, 0::BIGINT AS rejects,
               trans_date AS first_dt, amt AS first_amt
        FROM numbered WHERE oper_result = 'SUCCESS'
        UNION ALL
        SELECT w.card_num, w.place, w.trans_id, w.trans_date, w.amt,
               rejects + 1, r.trans_date, r.amt
        FROM walk w JOIN numbered r ON r.card_num = w.card_num AND r.place = w.place - rejects - 1
        WHERE r.oper_result = 'REJECT' AND r.amt > first_amt
          AND date_diff('second', r.trans_date, w.trans_date) < {window_seconds})
    SELECT * FROM walk"""


GUESSING_CHAINS = f"""
SELECT * EXCLUDE (place) FROM ({reject_chains_sql(1200)}) WHERE rejects >= 3
QUALIFY rejects = max(rejects) OVER (PARTITION BY card_num, place)
"""

THRESHOLD_BACKTEST = f"""
SELECT pair.rejects, limit_minutes, count(card_num) AS alerts, count(DISTINCT card_num) AS cards,
       coalesce(sum(amt), 0)::DECIMAL(20, 2) AS amt_total
FROM (SELECT rejects, unnest([5, 10, 20, 40]) AS limit_minutes
      FROM (SELECT unnest([2, 3, 4]) AS rejects)) pair
LEFT JOIN ({reject_chains_sql(2400)}) w ON w.rejects = pair.rejects
      AND date_diff('second', first_dt, trans_date) < 60 * limit_minutes
GROUP BY ALL
"""

COMMON_PURCHASE_POINTS = f"""
SELECT *, misused_cards / all_cards AS misused_share
FROM (SELECT terminal, count(DISTINCT card_num) AS misused_cards,
             min(trans_date) AS first_visit_dt, max(trans_date) AS last_visit_dt
      FROM fact_transactions
      JOIN (SELECT card_num, min(first_dt) AS onset FROM ({GUESSING_CHAINS}) GROUP BY ALL)
           USING (card_num)
      WHERE oper_result = 'SUCCESS' AND trans_date < onset AND trans_date >= onset - INTERVAL 14 DAY
      GROUP BY ALL)
JOIN (SELECT terminal, count(DISTINCT card_num) AS all_cards FROM fact_transactions
      WHERE oper_result = 'SUCCESS' GROUP BY ALL) USING (terminal)
WHERE misused_cards >= 2
"""
