"""Test merging changes and deletions into SCD Type 2 history tables."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardvigil.model import CARDS, OPEN_END_TIME
from cardvigil.operators import history as versioning
from cardvigil.storage.scratch import pin
from tests.support import assert_same_rows, at, frame

RUN_TIME = at("9 10:00")
ONE_SECOND = timedelta(seconds=1)
VALUES = st.sampled_from([None, "A", "B"])
SNAPSHOTS = st.dictionaries(st.sampled_from("123456"), VALUES, min_size=2)


def merge(spark, history, batch, source_keys, run_time=RUN_TIME) -> tuple[list, list]:
    """Merge a batch and return the updated history and the rejected rows."""
    history_df = frame(spark, history, CARDS.history_schema)
    batch = frame(spark, batch, CARDS.staging_schema)
    source_keys = frame(spark, [(key,) for key in source_keys], CARDS.schema[:1])
    changes_df = pin(
        versioning.classify_changes(CARDS, history_df, batch, source_keys, run_time)
    )
    merged_df = versioning.apply_changes(CARDS, history_df, changes_df)
    return (
        merged_df.collect(),
        versioning.find_rejected_changes(CARDS, batch, changes_df).collect(),
    )


def apply_snapshot(spark, history, day: int, snapshot: dict) -> list:
    batch = [(key, value, at(f"{day}")) for key, value in snapshot.items()]
    return merge(spark, history, batch, snapshot, at(f"{day} 10:00"))[0]


def test_tracks_inserts_updates_deletes_and_reinserts(spark):
    snapshots = [
        {"1": "A", "2": "A", "3": "A", "4": None},
        {"1": "A", "2": "B", "4": "A", "5": "A"},
        {"1": "A", "2": "B", "3": "A", "4": None, "5": "A"},
    ]
    history = []
    for day, snapshot in enumerate(snapshots, start=1):
        history = apply_snapshot(spark, history, day, snapshot)
    assert_same_rows(
        history,
        [
            ("1", "A", at("1"), OPEN_END_TIME, "N"),
            ("2", "A", at("1"), at("1 23:59:59"), "N"),
            ("2", "B", at("2"), OPEN_END_TIME, "N"),
            ("3", "A", at("1"), at("2 09:59:59"), "N"),
            ("3", "A", at("2 10:00"), at("2 23:59:59"), "Y"),
            ("3", "A", at("3"), OPEN_END_TIME, "N"),
            ("4", None, at("1"), at("1 23:59:59"), "N"),
            ("4", "A", at("2"), at("2 23:59:59"), "N"),
            ("4", None, at("3"), OPEN_END_TIME, "N"),
            ("5", "A", at("2"), OPEN_END_TIME, "N"),
        ],
    )


def test_rejects_stale_and_null_key_changes(spark):
    history = [
        ("1", "A", at("5"), OPEN_END_TIME, "N"),
        (None, "A", at("5"), OPEN_END_TIME, "N"),
    ]
    merged, rejected = merge(
        spark, history, [("1", "B", at("5")), (None, "C", at("6"))], ["1", None]
    )
    assert_same_rows(merged, history)
    assert_same_rows(
        rejected, [("1", "B", at("5"), "not_newer"), (None, "C", at("6"), "null_key")]
    )


def test_adjusts_start_times_to_avoid_inverted_intervals(spark):
    history = [
        ("back", "A", at("5"), OPEN_END_TIME, "Y"),
        ("gone", "A", at("20"), OPEN_END_TIME, "N"),
    ]
    merged, _ = merge(spark, history, [("back", "A", at("4"))], ["back", None])
    assert_same_rows(
        merged,
        [
            ("back", "A", at("5"), at("5"), "Y"),
            ("back", "A", at("5") + ONE_SECOND, OPEN_END_TIME, "N"),
            ("gone", "A", at("20"), at("20"), "N"),
            ("gone", "A", at("20") + ONE_SECOND, OPEN_END_TIME, "Y"),
        ],
    )


def test_row_deleted_between_change_and_key_extracts(spark):
    batch = [("1", "B", at("6"))]
    merged, _ = merge(spark, [("1", "A", at("5"), OPEN_END_TIME, "N")], batch, [])
    assert_same_rows(
        merged,
        [
            ("1", "A", at("5"), at("6") - ONE_SECOND, "N"),
            ("1", "B", at("6"), RUN_TIME - ONE_SECOND, "N"),
            ("1", "B", RUN_TIME, OPEN_END_TIME, "Y"),
        ],
    )
    assert_same_rows(merge(spark, merged, batch, [])[0], merged)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(SNAPSHOTS, min_size=3, max_size=3))
def test_snapshots_produce_contiguous_validity_intervals(spark, snapshots):
    history = []
    for day, snapshot in enumerate(snapshots, start=1):
        history = apply_snapshot(spark, history, day, snapshot)
    assert_same_rows(apply_snapshot(spark, history, day, snapshot), history)
    assert {
        row[0]: row[1] for row in history if row[3:] == (OPEN_END_TIME, "N")
    } == snapshot
    for key in {row.card_num for row in history}:
        intervals = sorted(row[2:4] for row in history if row.card_num == key)
        assert all(
            end + ONE_SECOND == start for (_, end), (start, _) in pairwise(intervals)
        )
        assert intervals[-1][1] == OPEN_END_TIME


@pytest.mark.parametrize(
    ("source", "gone"), [(["1"], ["2"]), (["1", None], []), ([], ["1", "2", None])]
)
def test_null_source_key_suppresses_delete_detection(spark, source, gone):
    history = [(key, "A", at("1"), OPEN_END_TIME, "N") for key in ("1", "2", None)]
    missing_keys_df = versioning.find_missing_keys_null_aware(
        CARDS,
        frame(spark, history, CARDS.history_schema),
        frame(spark, [(key,) for key in source], CARDS.schema[:1]),
    )
    assert_same_rows(missing_keys_df.select("card_num"), [(key,) for key in gone])


def test_repair_history_is_idempotent(spark, dirty_export):
    dirty_df = spark.read.parquet(f"{dirty_export}/card_history.parquet")
    repaired_df = pin(versioning.repair_history(CARDS, dirty_df))
    assert_same_rows(versioning.repair_history(CARDS, repaired_df), repaired_df)
