"""Tests for late-arriving, repaired and backdated data. The corrupt files are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from cardvigil.model import (
    BLACKLIST,
    OPEN_END_TIME,
    REPAIRS_SCHEMA,
    TERMINALS,
    TRANSACTIONS,
)
from cardvigil.plans import report, staging
from cardvigil.plans.load import (
    load_fact_feed,
    load_snapshots,
    run_daily_load,
    scheduled_run_time,
    find_loadable_files,
)
from cardvigil.queries import fraud_sql, late_arrivals, loading_sql
from cardvigil.queries.workspace import (
    NEXT_LOAD_TIME,
    REPAIR_LOAD_TIME,
    create_empty_warehouse,
    warehouse_copy,
)
from cardvigil.sources.inbox import BLACKLIST_FEED, TERMINAL_FEED, FolderInbox
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    to_multiset,
    frame,
    unpack_workbooks,
    make_workbook,
)

IS_UNREADABLE = "file_name IN (SELECT file_name FROM sheet_cells WHERE row_no IS NULL)"


@pytest.fixture
def warehouse(export, monkeypatch):
    """Return a warehouse copy and patch the query under test to use it."""
    test_warehouse = warehouse_copy(export)
    monkeypatch.setattr(late_arrivals, "warehouse_copy", lambda _: test_warehouse)
    return test_warehouse


def add_late_workbooks(database) -> None:
    new_workbooks_sql = "FROM late_workbooks ANTI JOIN feed_workbooks USING (file_name)"
    database.execute(f"INSERT INTO feed_workbooks {new_workbooks_sql}")
    unpack_workbooks(database)


def test_repaired_workbooks_load_once(spark, export, warehouse, expected):
    def load_pending_workbooks(run_time=None, after: date = date.min) -> list[date]:
        days = [
            day for day in expected.pending_dates() if day <= REPAIR_LOAD_TIME.date()
        ]
        for day in days:
            expected.append_blacklist(day)
        snapshot_dates = [day for day in days if day > after]
        return [
            d
            for d in snapshot_dates
            if expected.apply_snapshot(d, run_time or scheduled_run_time(d))
        ]

    def snapshot_tables() -> list:
        return [
            to_multiset(expected.rows(f"FROM {entity.table}"))
            for entity in (BLACKLIST, TERMINALS)
        ]

    applied_dates = load_pending_workbooks()
    old_entries, old_versions = snapshot_tables()
    expected.database.execute(
        f"""INSERT INTO feed_workbooks SELECT 'archive/' || file_name || '.backup', ''
            FROM ({loading_sql.PENDING_FILES})
            WHERE NOT {IS_UNREADABLE} AND (feed != 'terminals' OR file_date <= '{applied_dates[-1]}');
            DELETE FROM feed_workbooks WHERE file_name IN (SELECT file_name FROM late_workbooks)"""
    )
    add_late_workbooks(expected.database)
    assert load_pending_workbooks(REPAIR_LOAD_TIME, applied_dates[-1]) == [
        date(2024, 4, 2),
        date(2024, 4, 4),
    ]
    entries, versions = snapshot_tables()

    appended_entries = (entries - old_entries).elements()
    changes = [(BLACKLIST.table, key, "appended", day) for key, day in appended_entries]
    for *values, start, end, deleted_flag in (versions - old_versions).elements():
        was_open = (*values, start, OPEN_END_TIME, deleted_flag) in old_versions
        action = (
            ("closed", end)
            if was_open
            else ({"N": "opened", "Y": "deleted"}[deleted_flag], start)
        )
        changes.append((TERMINALS.table, values[0], *action))
    assert {change[2] for change in changes} == {
        "appended",
        "opened",
        "closed",
        "deleted",
    }
    assert_same_rows(
        late_arrivals.reload_repaired_workbooks(spark, export.folder), changes
    )

    inbox = late_arrivals.build_late_arrival_inbox(export, replacing=True)
    feeds = [BLACKLIST_FEED, TERMINAL_FEED]
    assert find_loadable_files(
        warehouse, inbox, feeds, REPAIR_LOAD_TIME.date()
    ).isEmpty()


def test_backdated_changes_raise_and_withdraw_events(
    spark, export, warehouse, expected
):
    for day in expected.pending_dates():
        expected.append_transactions(day)
    before = set(expected.rows(fraud_sql.FRAUD_CASES))
    expected.merge_bank(NEXT_LOAD_TIME)
    for day in expected.pending_dates():
        expected.append_blacklist(day)
        expected.apply_snapshot(day, scheduled_run_time(day))
    after = set(expected.rows(fraud_sql.FRAUD_CASES))
    assert after - before and before - after

    actions = {"raised": after - before, "withdrawn": before - after}
    alerts_df = late_arrivals.backdated_change_alerts(spark, export.folder)
    assert_same_rows(
        alerts_df,
        [(action, *event) for action, events in actions.items() for event in events],
    )
    assert report.update_case_table(warehouse).isEmpty()
    assert_same_rows(report.get_case_table(warehouse).read(), list(after))


def test_corrupt_and_misdated_workbooks_do_not_block_loading_replacements(
    spark, tmp_path
):
    warehouse = create_empty_warehouse(spark)
    inbox = FolderInbox(spark, str(tmp_path))
    corrupt_paths = (
        tmp_path / "terminals_02032024_b.xlsx",
        tmp_path / "passport_blacklist_02032024.xlsx",
    )
    unrepaired_paths = (
        tmp_path / "terminals_01032024.xlsx",
        tmp_path / "terminals_01032042.xlsx",
    )
    for path in (*corrupt_paths, *unrepaired_paths):
        path.write_bytes(b"cut off")
    (tmp_path / "terminals_02032042.xlsx").write_bytes(make_workbook(["misdated"]))
    (tmp_path / "terminals_02032024_a.xlsx").write_bytes(make_workbook(["a"]))
    load_snapshots(warehouse, inbox, NEXT_LOAD_TIME)
    load_fact_feed(warehouse, inbox, BLACKLIST_FEED, NEXT_LOAD_TIME)
    assert warehouse.ledger.table.read().isEmpty()

    corrupt_paths[0].write_bytes(make_workbook(["b"]))
    corrupt_paths[1].write_bytes(make_workbook(["2024-03-01", "p"]))
    for _ in range(2):
        run_daily_load(warehouse, inbox, [], NEXT_LOAD_TIME)
    active_version = (None, None, None, at("2"), OPEN_END_TIME, "N")
    assert_same_rows(
        warehouse.read(TERMINALS), [("a", *active_version), ("b", *active_version)]
    )
    assert_same_rows(warehouse.read(BLACKLIST), [("p", at("1"))])
