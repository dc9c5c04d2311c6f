"""Test sketch estimates against exact counts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import desc

from cardvigil.analytics.sketches import (
    estimate_active_cards,
    build_daily_card_sketches,
)
from cardvigil.model import TRANSACTIONS
from cardvigil.queries import analytics, loading_sql
from cardvigil.sources.export import Export
from tests.support import assert_same_rows, data_dir, open_database


@pytest.fixture(scope="module", params=["dirty", "sf0.1"])
def folder(request, dirty_export) -> str:
    return dirty_export if request.param == "dirty" else data_dir(request.param)


@pytest.fixture(scope="module")
def exact(folder):
    """Return a function that runs a query and maps its first ``n_keys`` columns to the rest."""
    database = open_database(folder)
    return lambda n_keys, sql: {
        row[:n_keys]: row[n_keys:] for row in database.sql(sql).fetchall()
    }


def test_active_card_estimates_are_within_five_percent(spark, folder, exact):
    expected = exact(
        2,
        """WITH used AS (
               SELECT trans_date::DATE AS day, oper_type, card_num, count(*) AS n
               FROM fact_transactions WHERE card_num NOT NULL AND day NOT NULL GROUP BY ALL)
           SELECT d.day, d.oper_type,
                  sum(n) FILTER (u.day = d.day), count(*) FILTER (u.day = d.day),
                  count(DISTINCT card_num) FILTER (u.day > d.day - 7), count(DISTINCT card_num)
           FROM (SELECT DISTINCT day, oper_type FROM used) d
           JOIN used u ON u.oper_type IS NOT DISTINCT FROM d.oper_type AND u.day <= d.day
           GROUP BY ALL""",
    )
    actual = analytics.approx_active_cards(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, values[0]) for key, values in expected.items()],
    )
    for row in actual:
        assert row[3:] == pytest.approx(expected[row[:2]][1:], rel=0.05, abs=2)


def test_sketches_are_invariant_to_duplicates_order_and_batching(spark, folder):
    df = Export(spark, folder).read(TRANSACTIONS)
    batches = [df.where("amt > 500"), df.orderBy(desc("trans_id"))]
    incremental_df = build_daily_card_sketches(batches[0]).union(
        build_daily_card_sketches(batches[1])
    )
    full_df = build_daily_card_sketches(df)
    assert_same_rows(
        estimate_active_cards(incremental_df).drop("operations"),
        estimate_active_cards(full_df).drop("operations"),
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder, exact):
    expected = exact(
        2,
        """SELECT oper_type, oper_result, list(amt ORDER BY amt) FROM fact_transactions
           WHERE amt NOT NULL GROUP BY ALL""",
    )
    actual = analytics.approx_amount_quantiles(spark, folder).collect()
    assert_same_rows([row[:2] for row in actual], list(expected))
    for row in actual:
        (amounts,) = expected[row[:2]]
        assert (row.operations, row.min_amt, row.max_amt) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, amount in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.002 * len(amounts) + 1
            )


def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(spark, folder, exact):
    expected = exact(
        3,
        """SELECT day, kind, value, count(*), sum(count(*)) OVER (PARTITION BY day, kind)
           FROM (SELECT trans_date::DATE AS day, unnest(['card', 'terminal']) AS kind,
                        unnest([card_num, terminal]) AS value FROM fact_transactions)
           WHERE day NOT NULL AND value NOT NULL GROUP BY day, kind, value""",
    )
    actual = {
        row[:3]: row for row in analytics.approx_busiest_keys(spark, folder).collect()
    }
    assert {
        key
        for key, (count, daily_total) in expected.items()
        if 100 * count >= daily_total
    } <= set(actual)
    for key, row in actual.items():
        count, daily_total = expected[key]
        assert row.day_rows == daily_total and count >= 0.008 * daily_total
        assert abs(row.est_rows - count) <= 0.002 * daily_total


def test_id_screen_has_no_false_negatives_and_few_false_positives(spark, folder, exact):
    expected = exact(
        2,
        f"""SELECT trans_id, count(*), trans_id IN (SELECT trans_id FROM fact_transactions)
            FROM ({loading_sql.VALID_LINES}) WHERE trans_id NOT NULL GROUP BY trans_id""",
    )
    actual = analytics.approx_stored_id_screen(spark, folder).collect()
    assert_same_rows([row[:2] for row in actual], list(expected))
    assert {row.maybe_stored for row in actual if expected[row[:2]][0]} == {True}
    new_id_flags = [row.maybe_stored for row in actual if not expected[row[:2]][0]]
    assert sum(new_id_flags) <= 0.01 * len(new_id_flags) + 5
