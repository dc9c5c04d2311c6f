"""End-to-end tests of the scheduled jobs, with and without failures, against a SQL reference warehouse."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from cardvigil.audits.loads import FACT_TIME_COLUMNS
from cardvigil.model import (
    BANK_DIMENSIONS,
    DIMENSIONS,
    FACTS,
    INITIAL_WATERMARK,
    OPEN_END_TIME,
    TERMINALS,
    TRANSACTIONS,
)
from cardvigil.plans import report, staging
from cardvigil.plans.cycle import catch_up
from cardvigil.plans.load import (
    load_fact_feed,
    run_daily_load,
    scheduled_run_time,
    find_loadable_files,
)
from cardvigil.plans.maintenance import copy_transactions_by_day
from cardvigil.plans.setup import set_up_warehouse
from cardvigil.queries import jobs, loading, loading_sql
from cardvigil.queries.workspace import (
    NEXT_LOAD_TIME,
    REPORT_TIME,
    create_empty_warehouse,
    warehouse_copy,
)
from cardvigil.sources.inbox import FEEDS, TRANSACTION_FEED, FolderInbox
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    to_multiset,
    crashing_at,
    make_workbook,
)


def test_setup_creates_nineteen_tables(spark, dirty_export):
    columns = sorted(
        jobs.warehouse_setup(spark, dirty_export).collect(), key=lambda c: c.column_no
    )
    row_counts = {column.table_name: column.row_count for column in columns}
    assert len(row_counts) == 19
    assert {table: count for table, count in row_counts.items() if count} == {
        "meta": 4,
        "meta_rep": 1,
    }

    def get_schema(table: str) -> list:
        return [(c.column_name, c.data_type) for c in columns if c.table_name == table]

    for entity in (*FACTS, *DIMENSIONS):
        dtypes = spark.read.parquet(f"{dirty_export}/{entity.table}.parquet").dtypes
        assert get_schema(entity.table) == dtypes
        if entity in FACTS:
            assert get_schema(f"stg_{entity.name}") == dtypes
        else:
            assert get_schema(f"stg_{entity.name}") == [
                *dtypes[:-3],
                ("update_dt", "timestamp_ntz"),
            ]
            assert get_schema(f"stg_{entity.name}_del") == dtypes[:1]


def test_setup_is_idempotent(spark, export, tmp_path):
    warehouse = set_up_warehouse(spark, str(tmp_path), export.sources())
    warehouse.load_marks.advance({"cards": at("5")})
    files = set(tmp_path.rglob("*"))
    set_up_warehouse(spark, str(tmp_path), export.sources())
    assert set(tmp_path.rglob("*")) == files
    watermarks = warehouse.load_marks.read(["cards", "clients"])
    assert watermarks == {"cards": at("5"), "clients": INITIAL_WATERMARK}


def test_initial_load(spark, dirty_export, expected):
    for entity in (*FACTS, *DIMENSIONS):
        expected.database.execute(f"DELETE FROM {entity.table}")
    expected.database.execute("UPDATE load_marks SET last_update_dt = NULL")
    expected.load(expected.oldest_dates(), NEXT_LOAD_TIME)
    table_stats_sql = loading_sql.union_all(
        f"""SELECT '{entity.table}' AS target_table, count(*) AS row_count,
                   count(DISTINCT {entity.key}) AS key_count,
                   min({time_col}) AS first_dt, max({time_col}) AS last_dt FROM {entity.table}"""
        for entity, time_col in (
            FACT_TIME_COLUMNS | dict.fromkeys(DIMENSIONS, "effective_from")
        ).items()
    )
    assert_matches_sql(
        jobs.initial_load(spark, dirty_export), expected.database, table_stats_sql
    )


def test_daily_load_returns_change_log(spark, dirty_export, expected):
    def snapshot_table(entity) -> Counter:
        return to_multiset(expected.rows(f"FROM {entity.table}"))

    before = {entity: snapshot_table(entity) for entity in (*FACTS, *DIMENSIONS)}
    expected.load(expected.oldest_dates(), NEXT_LOAD_TIME)

    def classify_change(entity, row: tuple) -> tuple:
        if entity in FACTS:
            return "appended", row[1]
        start, end, deleted_flag = row[-3:]
        if end != OPEN_END_TIME:
            return "closed", end
        return {"N": "opened", "Y": "deleted"}[deleted_flag], start

    changes = [
        (entity.table, row[0], *classify_change(entity, row))
        for entity, old_rows in before.items()
        for row in (snapshot_table(entity) - old_rows).elements()
    ]
    assert {change[2] for change in changes} == {
        "appended",
        "opened",
        "closed",
        "deleted",
    }
    assert_same_rows(jobs.daily_load(spark, dirty_export), changes)


def test_daily_load_restart(spark, dirty_export, expected):
    expected.load(expected.oldest_dates(), NEXT_LOAD_TIME)
    dimension_queries = [
        f"""SELECT '{d.table}' AS target_table, count(*) AS row_count,
                   count(*) FILTER ({loading_sql.IS_ACTIVE}) AS live_rows,
                   count(*) FILTER ({loading_sql.IS_OPEN} AND deleted_flg = 'Y') AS open_tombstones,
                   {loading_sql.mark(d.name)} AS mark FROM {d.table}"""
        for d in DIMENSIONS
    ]
    fact_queries = [
        f"SELECT '{f.table}', count(*), NULL, NULL, NULL FROM {f.table}" for f in FACTS
    ]
    table_stats_sql = loading_sql.union_all(dimension_queries + fact_queries)
    assert_matches_sql(
        jobs.daily_load_restart(spark, dirty_export), expected.database, table_stats_sql
    )


def test_daily_load_recovers_from_repeated_crashes(export, expected):
    warehouse = warehouse_copy(export)
    watermarks = warehouse.load_marks.frame().collect()
    for folder in ("/client_history/", "/meta/", "/loaded_files/"):
        assert_same_rows(warehouse.load_marks.frame(), watermarks)
        with crashing_at(folder):
            run_daily_load(warehouse, export.inbox(), export.sources(), NEXT_LOAD_TIME)
        assert warehouse.ledger.table.read().isEmpty()
    run_daily_load(warehouse, export.inbox(), export.sources(), NEXT_LOAD_TIME)

    dates = expected.oldest_dates()
    expected.load(dates, NEXT_LOAD_TIME)
    expected.assert_equals(warehouse)
    invalid_lines_sql = (
        f"{loading_sql.INVALID_LINES} AND file_date = '{dates[TRANSACTION_FEED]}'"
    )
    assert_matches_sql(
        staging.get_line_quarantine(warehouse).read(),
        expected.database,
        invalid_lines_sql,
    )


def test_catch_up_resumes_from_failed_report(export, expected):
    warehouse = warehouse_copy(export)
    with crashing_at("/rep_fraud/batch=2"):
        catch_up(warehouse, export.inbox(), export.sources())
    for _ in range(2):
        catch_up(warehouse, export.inbox(), export.sources())

    for day in expected.pending_dates():
        expected.load(dict.fromkeys(FEEDS, day), scheduled_run_time(day))
        expected.report(scheduled_run_time(day) + timedelta(minutes=5))
    expected.assert_equals(warehouse)
    assert len(expected.rows("SELECT DISTINCT report_dt FROM mart")) == 3
    assert find_loadable_files(warehouse, export.inbox()).isEmpty()
    loaded_files_df = warehouse.ledger.table.read().select(
        "file_name", "feed", "file_date"
    )
    valid_files_sql = f"""{loading_sql.PENDING_FILES} AND (feed, file_date) != ('terminals', '2024-04-02')
                 AND file_name NOT IN (SELECT file_name FROM sheet_cells WHERE row_no IS NULL)"""
    assert_matches_sql(loaded_files_df, expected.database, valid_files_sql)
    quarantined_rows = (
        staging.get_workbook_quarantine(warehouse, TERMINALS).read().collect()
    )
    reason_counts = Counter(row.reason for row in quarantined_rows)
    assert (reason_counts["unreadable"], reason_counts["incomplete_snapshot"]) == (1, 2)


def test_terminal_snapshots_are_applied_in_date_order(spark, dirty_export, expected):
    for day in expected.pending_dates():
        expected.apply_snapshot(day, scheduled_run_time(day))
    history_sql = loading_sql.with_end_as_string("FROM terminal_history")
    assert_matches_sql(
        loading.load_terminal_history(spark, dirty_export),
        expected.database,
        history_sql,
    )


def test_late_snapshot_part_is_quarantined_without_deleting_rows(spark, tmp_path):
    warehouse = create_empty_warehouse(spark)
    inbox = FolderInbox(spark, str(tmp_path))
    for sender in ("early", "late"):
        (tmp_path / f"terminals_01032024_{sender}.xlsx").write_bytes(
            make_workbook([sender])
        )
        run_daily_load(warehouse, inbox, [], NEXT_LOAD_TIME)
    assert_same_rows(
        warehouse.read(TERMINALS),
        [("early", None, None, None, at("1"), OPEN_END_TIME, "N")],
    )
    quarantined_df = staging.get_workbook_quarantine(warehouse, TERMINALS).read()
    assert_same_rows(quarantined_df.select("reason"), [("late_part",)])


def test_report_retry_after_failed_watermark_update_adds_no_duplicates(
    export, expected
):
    warehouse = warehouse_copy(export)
    with crashing_at("/meta_rep/"):
        report.run_daily_report(warehouse, REPORT_TIME)
    report.run_daily_report(warehouse, REPORT_TIME + timedelta(hours=1))
    expected.report(REPORT_TIME)
    expected.assert_equals(warehouse)


def test_fact_load_and_copy_reruns_add_no_duplicates(export, expected):
    warehouse = warehouse_copy(export)
    for _ in range(2):
        load_fact_feed(warehouse, export.inbox(), TRANSACTION_FEED, NEXT_LOAD_TIME)
        table_copy = copy_transactions_by_day(warehouse)
    appended_rows = expected.rows(loading_sql.APPENDED_TRANSACTIONS)
    assert any(row[0] is None for row in appended_rows)
    assert table_copy.read().count() == export.read(TRANSACTIONS).count() + len(
        appended_rows
    )


def test_staging_tables_contain_only_current_batch(spark, dirty_export, expected):
    expected_counts = []
    for run_no, day in enumerate([*expected.pending_dates(), None], start=1):
        date_match = f"= '{day}'" if day else "IS NULL"
        terminals_sql = f"SELECT terminal_id FROM ({loading_sql.TERMINAL_ROWS}) WHERE update_dt {date_match}"
        file_date_filter = f"AND file_date {date_match}"
        key_sql = {
            "transactions": f"SELECT trans_id FROM ({loading_sql.VALID_LINES} {file_date_filter})",
            "blacklist": f"SELECT passport_num FROM ({loading_sql.BLACKLIST_ROWS} {file_date_filter})",
            **dict.fromkeys(["terminals", "terminals_del"], terminals_sql),
        }
        for d in BANK_DIMENSIONS:
            key_sql[d.name] = (
                f"SELECT {d.key} FROM ({loading_sql.staged_changes_sql(d)} AND {run_no} = 1)"
            )
            key_sql[f"{d.name}_del"] = f"SELECT {d.key} FROM bank_{d.name}"
        for name, sql in key_sql.items():
            (counts,) = expected.rows(
                f"SELECT count(*), count(DISTINCT key) FROM ({sql}) t(key)"
            )
            expected_counts.append((run_no, f"stg_{name}", day, *counts))
    assert_same_rows(jobs.staging_run_log(spark, dirty_export), expected_counts)
