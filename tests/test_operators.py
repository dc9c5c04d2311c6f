"""Tests that the skew-safe operators match brute-force results and distribute work across partitions."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rand, spark_partition_id

from cardvigil.model import OPEN_END_TIME
from cardvigil.operators.bloom import build_filter, probe_filter
from cardvigil.operators.copies import compress_duplicates, expand_duplicates
from cardvigil.operators.graph import (
    connected_components,
    find_nearest_sources,
    personalised_pagerank,
)
from cardvigil.operators.periods import MAX_VERSIONS_SETTING, ValidityPeriods
from cardvigil.operators.sequences import SLICE, Sequences, running_max, running_sum
from cardvigil.operators.skew import (
    MAX_GROUP_ROWS_SETTING,
    find_hot_groups,
    lookup_join,
)
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    at,
    frame,
    get_physical_plan,
    settings,
)

PERIOD_SCHEMA = (
    "key string, value int, effective_from timestamp_ntz, effective_to timestamp_ntz"
)


def at_second(offset: int):
    return at("1") + timedelta(seconds=offset)


@pytest.mark.parametrize(
    "seconds", [5000, 1], ids=["spread in time", "all in one second"]
)
def test_sliced_sequences_match_brute_force(spark, seconds):
    rng = Random(0)
    keys = ["hot"] * 600 + [None] * 60 + ["a", "b", "b"] * 5
    rows = [(key, at_second(rng.randrange(seconds)), rng.randrange(3)) for key in keys]
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "50"}):
        df = frame(spark, rows, "key string, time timestamp_ntz, value long")
        sequences = Sequences.of(df, ["key"], ["time", "value"])
    actual = (
        sequences.shift(back=("value", -3), ahead=("value", 1))
        .running(total=running_sum("value"))
        .running(backward=True, inclusive=False, highest=running_max("value"))
    )

    expected = []
    for key in set(keys):
        group = sorted(row[1:] for row in rows if row[0] == key)
        values = [value for _, value in group]
        lags, leads, totals = (
            [None] * 3 + values,
            [*values[1:], None],
            accumulate(values),
        )
        suffix_max = [
            max(values[index + 1 :], default=None) for index in range(len(values))
        ]
        expected += [
            (key, *row, *rest)
            for row, *rest in zip(group, lags, leads, totals, suffix_max)
        ]
    assert_same_rows(actual.rows(), expected)
    assert sequences.whole.count() == 15
    assert sequences.sliced.groupBy(SLICE).count().agg(F.max("count")).first()[0] < 150


@pytest.mark.parametrize("max_versions", ["1000", "3"], ids=["ordinary", "crowded"])
def test_validity_periods_match_brute_force(spark, max_versions):
    rng = Random(1)
    versions = []
    for key in ["deep"] * 60 + ["few", "few", None]:
        start = rng.randrange(600)
        ends = [
            at_second(start + rng.randrange(-2, length)) for length in (3, 20, 300)
        ] * 10
        versions.append(
            (key, rng.choice([None, 1, 2]), at_second(start), rng.choice(ends))
        )
    versions += [("deep", 7, at_second(700), OPEN_END_TIME), versions[0]]
    events = [
        (key, at_second(n))
        for key in ("deep", "few", "new", None)
        for n in range(-2, 950)
    ]
    events += [("deep", None), ("deep", OPEN_END_TIME), events[300]]

    def find_versions(key, time) -> list:
        return [
            v for v in versions if key and time and v[0] == key and v[2] <= time <= v[3]
        ]

    def get_value_as_of(key, time):
        return max(
            find_versions(key, time),
            key=lambda v: (v[2], v[1] or 0),
            default=[None] * 2,
        )[1]

    with settings(spark, {MAX_VERSIONS_SETTING: max_versions}):
        periods = ValidityPeriods.of(frame(spark, versions, PERIOD_SCHEMA), "key")
    assert (periods.crowded is not None) == (max_versions == "3")
    events_df = frame(spark, events, "key string, time timestamp_ntz")
    assert_same_rows(
        periods.attach(events_df, "time"),
        [(*e, v[1]) for e in events for v in find_versions(*e)],
    )
    resolved_df = periods.timeline().attach(events_df, "time", "left")
    assert_same_rows(
        resolved_df, [(*event, get_value_as_of(*event)) for event in events]
    )


def test_duplicate_compression_round_trips(spark):
    counts = {"flood": 25_000, "six": 6, "five": 5, "two": 2, "one": 1}
    df = frame(
        spark,
        [(key,) for key, count in counts.items() for _ in range(count)],
        "key string",
    )
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "1"}):
        compressed_df = compress_duplicates(
            df, find_hot_groups(df, ["key"]), leading=3, trailing=1
        )
    hot_key_rows = compressed_df.where("key = 'flood'").orderBy("copy_no").collect()
    assert [row.copies for row in hot_key_rows] == [1, 1, 1, 24_996, 1]
    assert (
        dict(
            expand_duplicates(compressed_df, 4)
            .distinct()
            .groupBy("key")
            .count()
            .collect()
        )
        == counts
    )


def skewed_rows(spark):
    """Return a skewed DataFrame in which a third of the rows are identical."""
    return spark.range(0, 60_000, 1, 8).selectExpr("IF(id % 3 = 0, 0, id) AS key")


def test_salting_distributes_identical_rows_across_partitions(spark):
    salting_conf = {
        MAX_GROUP_ROWS_SETTING: "1000",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, NO_BROADCASTS | salting_conf):
        df = skewed_rows(spark)
        joined_df = lookup_join(
            df, df.distinct(), ["key"], "inner", find_hot_groups(df, ["key"])
        )
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 7_000


def test_lookup_join_allows_aqe_to_split_skewed_partitions(spark):
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCASTS | skew_join_conf):
        df = skewed_rows(spark).withColumn("payload", rand(0))
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        totals_df = joined_df.groupBy("key").agg(F.sum(expr("payload * count")))
        totals_df.collect()
    assert "skew=true" in get_physical_plan(totals_df)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = list(range(300))
    Random(2).shuffle(nodes)
    path = nodes[:150]
    star = nodes[150:280]
    cycle = nodes[280:]
    edges = [*zip(path, path[1:]), *[(star[0], node) for node in star]]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    expected = [
        (n, min(component))
        for component in (path, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert_same_rows(
        connected_components(frame(spark, edges, "a int, b int")), expected
    )


def test_nearest_source_uses_fewest_hops_then_smallest_id(spark):
    links = {"x": "ac", "y": "bcd", "z": "de", "w": "fg"}
    memberships = [(node, link) for link, nodes in links.items() for node in nodes]
    nearest_df = find_nearest_sources(
        frame(spark, memberships, "node string, link string"),
        frame(spark, "abh", "node string"),
    )
    assert_same_rows(
        nearest_df,
        [*[(s, s, 0) for s in "abh"], ("c", "a", 1), ("d", "b", 1), ("e", "b", 2)],
    )


@pytest.mark.parametrize("steps", [1, 4])
def test_pagerank_matches_power_iteration(spark, steps):
    edges = [("a", "a"), ("a", "y"), ("b", "y"), ("c", "z")]
    neighbours = defaultdict(list)
    for card, shop in edges:
        neighbours["card", card].append(("shop", shop))
        neighbours["shop", shop].append(("card", card))
    scores = seed_scores = {node: float(node == ("card", "a")) for node in neighbours}
    for _ in range(steps):
        scores = {
            node: 0.15 * seed_scores[node]
            + 0.85 * sum(scores[n] / len(neighbours[n]) for n in adjacent)
            for node, adjacent in neighbours.items()
        }
    seeds_df = frame(spark, ["a", "a", "q"], "card string")
    ranks_df = personalised_pagerank(
        frame(spark, edges, "card string, shop string"), seeds_df, steps
    )
    assert {
        (row.side, row.node): row.score for row in ranks_df.collect()
    } == pytest.approx(scores)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr(
        "lpad(id, 9, '0') AS key", "id % 2 = 0 AS stored"
    )
    bloom_df = build_filter(keys_df.where("stored"), "key", capacity=20_000)
    hits_df = probe_filter(keys_df, "key", bloom_df, "hit").where("hit")
    hit_counts = dict(hits_df.groupBy("stored").count().collect())
    assert hit_counts[True] == 20_000
    assert hit_counts[False] < 100
    assert bloom_df.count() * 24 <= 20_000 * 4
