"""DuckDB SQL equivalents of the ``analytics`` queries that have exact results."""

from __future__ import annotations

from cardvigil.model import ACCOUNTS, CARDS, CLIENTS, Dimension
from cardvigil.queries.fraud_sql import (
    ALL_TRANSACTIONS,
    GUESSING_CHAINS,
    BLACKLISTED_DT,
    SUCCESS_AMT,
    with_terminal_city,
)
from cardvigil.queries.loading_sql import IS_ACTIVE, ONE_SECOND, desc_nulls_last_sql

_AS_OF_TIME = "TIMESTAMP '2024-03-15 12:00:00'"


def _snapshot_sql(dimension: Dimension) -> str:
    return f"""(
    FROM {dimension.table} WHERE {dimension.key} IS NOT NULL AND deleted_flg = 'N'
     AND {_AS_OF_TIME} BETWEEN effective_from AND effective_to
    QUALIFY row_number() OVER (PARTITION BY {dimension.key}
        ORDER BY {desc_nulls_last_sql("effective_from", *dimension.attributes)}) = 1)"""


CARD_REGISTER = f"""
SELECT card_num, c.account, valid_to, client AS client_id, last_name, passport_num,
       passport_valid_to, phone, coalesce({BLACKLISTED_DT} < {_AS_OF_TIME}, false) AS blocked
FROM {_snapshot_sql(CARDS)} c
LEFT JOIN {_snapshot_sql(ACCOUNTS)} a ON c.account = a.account
LEFT JOIN {_snapshot_sql(CLIENTS)} p ON a.client = p.client_id
"""

STOP_LIST = f"""
SELECT card_num, client_id, reason, min(due) AS limit_dt,
       min(due) < TIMESTAMP '2024-03-30 10:00:00' AS in_force
FROM (SELECT nullif(rtrim(c.card_num, ' '), '') AS card_num, client_id,
             unnest(['expired_contract', 'expired_passport', 'blocked_passport']) AS reason,
             unnest([valid_to, passport_valid_to, {BLACKLISTED_DT}]) AS due
      FROM (FROM card_history WHERE {IS_ACTIVE} AND card_num IS NOT NULL) c
      JOIN (FROM account_history WHERE {IS_ACTIVE}) a USING (account)
      JOIN (FROM client_history WHERE {IS_ACTIVE}) p ON client = client_id)
WHERE due < TIMESTAMP '2024-04-29 10:00:00' GROUP BY ALL
"""

OWNERSHIP_TIMELINE = f"""
WITH owned AS (
    SELECT DISTINCT nullif(rtrim(c.card_num, ' '), '') AS card, client,
           greatest(c.effective_from, a.effective_from) AS first_second,
           least(c.effective_to, a.effective_to) AS last_second
    FROM card_history c JOIN account_history a USING (account)
    WHERE c.deleted_flg = 'N' AND a.deleted_flg = 'N' AND first_second <= last_second),
starts AS (
    FROM owned s WHERE NOT EXISTS (FROM owned o WHERE o.card = s.card AND o.client = s.client
        AND s.first_second - {ONE_SECOND} BETWEEN o.first_second AND o.last_second)),
ends AS (
    FROM owned e WHERE NOT EXISTS (FROM owned o WHERE o.card = e.card AND o.client = e.client
        AND e.last_second + {ONE_SECOND} BETWEEN o.first_second AND o.last_second))
SELECT card AS card_num, client AS client_id, starts.first_second AS owned_from,
       strftime(min(ends.last_second), '%Y-%m-%d %H:%M:%S') AS owned_to
FROM starts JOIN ends USING (card, client) WHERE ends.last_second >= starts.first_second
GROUP BY ALL
"""


def _trailing_window(seconds: int) -> str:
    return f"""OVER (PARTITION BY card_num ORDER BY trans_date
                     RANGE BETWEEN INTERVAL {seconds - 1} SECOND PRECEDING AND CURRENT ROW)"""


VELOCITY_FEATURES = f"""
SELECT trans_id, card_num, trans_date, amt,
       count(*) {_trailing_window(1200)} AS ops_20m,
       count(*) FILTER (oper_result = 'REJECT') {_trailing_window(1200)} AS rejects_20m,
       count(*) {_trailing_window(3600)} AS ops_1h,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS') {_trailing_window(86400)}, 0)::DECIMAL(20, 2)
           AS success_amt_24h,
       date_diff('second', max(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date
           RANGE BETWEEN UNBOUNDED PRECEDING AND {ONE_SECOND} PRECEDING), trans_date) AS idle_s
FROM fact_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
"""

CITY_TURNOVER = f"""
SELECT trans_date::DATE AS trans_day, terminal_city, oper_type, count(*) AS operations,
       count(*) FILTER (oper_result = 'REJECT') AS rejects, count(DISTINCT card_num) AS cards,
       {SUCCESS_AMT} AS success_amt
FROM ({with_terminal_city(ALL_TRANSACTIONS)}) WHERE trans_date IS NOT NULL GROUP BY ALL
"""

_SHARED_IDENTIFIERS = " UNION ".join(
    f"""SELECT a.client_id AS client, b.client_id AS partner
        FROM client_history a JOIN client_history b USING ({column})"""
    for column in ("passport_num", "phone")
)
_CLIENTS = "SELECT DISTINCT client_id FROM client_history WHERE client_id IS NOT NULL"
_BLACKLISTED_CLIENTS = (
    f"{_CLIENTS} AND passport_num IN (SELECT passport_num FROM fact_blacklist)"
)

CLIENT_GROUPS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({_SHARED_IDENTIFIERS}),
reach AS (
    SELECT client_id, client_id AS origin FROM ({_CLIENTS})
    WHERE NOT EXISTS (FROM pairs WHERE client = client_id AND partner < client)
    UNION
    SELECT partner, origin FROM reach JOIN pairs ON client = client_id WHERE partner > origin)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(*) FILTER (client_id IN ({_BLACKLISTED_CLIENTS})) OVER (PARTITION BY group_id) AS listed_members
FROM (SELECT client_id, min(origin) AS group_id FROM reach GROUP BY ALL)
"""

BLACKLIST_DISTANCES = f"""
WITH RECURSIVE pairs AS MATERIALIZED (
    FROM ({_SHARED_IDENTIFIERS} UNION
          SELECT a.client, b.client FROM account_history a JOIN account_history b USING (account))
    WHERE partner IN ({_CLIENTS})),
reach (client_id, hops, nearest_listed) USING KEY (client_id) AS (
    SELECT client_id, 0, client_id FROM ({_BLACKLISTED_CLIENTS})
    UNION ALL
    SELECT partner, min(hops) + 1, min(nearest_listed) FROM reach JOIN pairs ON client = client_id
    WHERE partner NOT IN (SELECT client_id FROM recurring.reach) GROUP BY partner)
SELECT * FROM reach
"""

_PAGERANK_STEPS = ", ".join(f"""scores{step + 1} AS MATERIALIZED (
        SELECT n.node_type, n.node_id, n.degree,
               0.15 * n.score + 0.85 * sum(s.score / s.degree) AS score
        FROM scores0 n JOIN arcs USING (node_type, node_id)
        JOIN scores{step} s ON s.node_id = neighbour AND s.node_type <> n.node_type
        GROUP BY n.node_type, n.node_id, n.degree, n.score)""" for step in range(10))

PROPAGATED_RISK = f"""
WITH edges AS (SELECT DISTINCT card_num, terminal FROM fact_transactions
               WHERE card_num IS NOT NULL AND terminal IS NOT NULL),
arcs AS MATERIALIZED (
    SELECT 'card' AS node_type, card_num AS node_id, terminal AS neighbour FROM edges
    UNION ALL SELECT 'terminal', terminal, card_num FROM edges),
scores0 AS MATERIALIZED (
    SELECT * EXCLUDE (suspect), suspect::DOUBLE / greatest(sum(suspect) OVER (), 1) AS score
    FROM (SELECT *, (node_type = 'card' AND
                     node_id IN (SELECT card_num FROM ({GUESSING_CHAINS})))::INT AS suspect
          FROM (SELECT node_type, node_id, count(*) AS degree FROM arcs GROUP BY ALL))),
{_PAGERANK_STEPS}
SELECT * FROM scores10
"""
