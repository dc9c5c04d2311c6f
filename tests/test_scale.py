"""Tests that extreme data distributions give correct results at bounded cost with default settings."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad

from cardvigil.fraud.enrichment import Enrichment, VersionMode
from cardvigil.model import OPEN_END_TIME, TRANSACTIONS
from cardvigil.operators.facts import prefilter_stored_rows
from cardvigil.operators.graph import find_nearest_sources
from cardvigil.operators.skew import MAX_GROUP_ROWS_SETTING
from cardvigil.queries import report_steps
from cardvigil.session import run_concurrently
from cardvigil.sources.export import Export
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    at,
    frame,
    get_physical_plan,
    settings,
    write_export,
)


def bank(folder, transactions: list, **versions_by_card: int) -> str:
    """Write an export where each card and its own account and client have the given version count."""

    def build_history(*values) -> list:
        return [
            (
                card,
                *[card if value == "own" else value for value in values],
                start,
                end,
                "N",
            )
            for card, count in versions_by_card.items()
            for n, start in enumerate(
                at("1") + timedelta(seconds=n) for n in range(count)
            )
            for end in [start if n + 1 < count else OPEN_END_TIME]
        ]

    return write_export(
        folder,
        fact_transactions=transactions,
        card_history=build_history("own"),
        account_history=build_history(None, "own"),
        client_history=build_history(*[None] * 7),
        terminal_history=[("t", "POS", "Aton", None, at("1"), OPEN_END_TIME, "N")],
    )


SAMPLE_TRANSACTION = ("1", at("2 10:00"), "used", None, None, "SUCCESS", "t")


def test_queries_preserve_all_rows_of_heavily_duplicated_input(spark, tmp_path):
    folder = bank(tmp_path, [SAMPLE_TRANSACTION] * 200_000, used=1)
    queries = [
        *[
            report_steps.gaps_to_next,
            report_steps.next_cities,
            report_steps.spans_of_four,
        ],
        *[
            report_steps.previous_results,
            report_steps.previous_amounts,
            report_steps.guess_flags,
        ],
    ]

    def count_rows_and_non_nulls(query) -> tuple:
        result = query(spark, folder)
        return tuple(result.agg(F.count("*"), F.count(result.columns[-1])).first())

    counts = run_concurrently(
        spark,
        [lambda query=query: count_rows_and_non_nulls(query) for query in queries],
    )
    assert counts == [(200_000, 200_000 - nulls) for nulls in (1, 1, 3, 2, 200_000, 0)]


@pytest.mark.parametrize(
    "versions, holders", [(VersionMode.ALL, 70**3), (VersionMode.AS_OF, 1)]
)
def test_holders_exclude_unused_cards_and_are_spread_across_tasks(
    spark, tmp_path, versions, holders
):
    export = Export(spark, bank(tmp_path, [SAMPLE_TRANSACTION], used=70, unused=1_000))
    holders_df = Enrichment(export.read(TRANSACTIONS), export, versions)._holders.rows
    rows_per_task = [
        size for _, size in holders_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == holders
    assert max(rows_per_task) <= 1 + holders / 5


def test_prefilter_with_one_old_id_does_not_shuffle_stored_ids(spark):
    key = lpad("id", 9, "0").alias("key")
    incoming = spark.range(100_000, 101_000).union(spark.range(1)).select(key)
    with settings(spark, NO_BROADCASTS):
        candidates = prefilter_stored_rows(
            spark.range(100_000).select(key), incoming, "key"
        )
        assert (
            "Exchange"
            not in get_physical_plan(candidates).partition("BroadcastExchange")[0]
        )
        keys = [row.key for row in candidates.collect()]
    assert "000000000" in keys and len(keys) < 1_000


@pytest.mark.parametrize("length, group_limit", [(500, 100_000), (40, 30)])
def test_finds_nearest_source_from_both_ends_of_long_chain(spark, length, group_limit):
    links = [(node, link) for node in range(length + 1) for link in (node, node + 1)]
    memberships = frame(spark, [*links, (-1, -1), (-2, -1)], "node long, link long")
    with settings(spark, {MAX_GROUP_ROWS_SETTING: str(group_limit)}):
        result = find_nearest_sources(
            memberships, frame(spark, [(0,), (length,)], "node long")
        )
    expected = [
        (node, *min((node, 0), (length - node, length))) for node in range(length + 1)
    ]
    assert_same_rows(result.select("node", "hops", "nearest"), expected)
