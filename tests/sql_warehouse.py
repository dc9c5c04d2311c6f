"""Reference implementation of the daily load and report as sequential DuckDB SQL statements."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from cardvigil.model import (
    BANK_DIMENSIONS,
    BLACKLIST,
    DIMENSIONS,
    FACTS,
    TERMINALS,
    TRANSACTIONS,
)
from cardvigil.queries import fraud_sql
from cardvigil.queries import loading_sql as sql
from cardvigil.storage.warehouse import Warehouse
from tests.support import assert_matches_sql


class SqlWarehouse:
    def __init__(self, database):
        self.database = database
        database.execute(f"CREATE TABLE mart AS {fraud_sql.LATEST_DAY_REPORT} LIMIT 0")

    def rows(self, query: str) -> list[tuple]:
        return self.database.sql(query).fetchall()

    def pending_dates(self) -> list[date]:
        return sorted(
            {
                day
                for (day,) in self.rows(f"SELECT file_date FROM ({sql.PENDING_FILES})")
            }
        )

    def oldest_dates(self) -> dict[str, date]:
        return dict(
            self.rows(
                f"SELECT feed, min(file_date) FROM ({sql.PENDING_FILES}) GROUP BY 1"
            )
        )

    def load(self, file_dates: Mapping[str, date], run_time: datetime) -> None:
        self.append_transactions(file_dates["transactions"])
        self.append_blacklist(file_dates["passport_blacklist"])
        self.apply_snapshot(file_dates["terminals"], run_time)
        self.merge_bank(run_time)

    def append_transactions(self, file_date: date) -> None:
        self._append(TRANSACTIONS, sql.VALID_LINES, file_date)

    def append_blacklist(self, file_date: date) -> None:
        self._append(BLACKLIST, sql.BLACKLIST_ROWS, file_date)

    def merge_bank(self, run_time: datetime) -> None:
        for dimension in BANK_DIMENSIONS:
            self._merge(
                dimension, sql.bank_versions_sql(dimension, f"TIMESTAMP '{run_time}'")
            )
            watermark_sql = (
                f"SELECT max(update_dt) FROM ({sql.staged_changes_sql(dimension)})"
            )
            self._advance(dimension.name, watermark_sql)

    def apply_snapshot(self, file_date: date, run_time: datetime) -> bool:
        snapshot_sql = f"FROM ({sql.TERMINAL_ROWS}) WHERE update_dt = '{file_date}' AND terminal_id NOT NULL"
        unreadable_sql = f"""FROM sheet_cells JOIN ({sql.PENDING_FILES}) USING (file_name)
                         WHERE feed = 'terminals' AND file_date = '{file_date}' AND row_no IS NULL"""
        if not self.rows(snapshot_sql) or self.rows(unreadable_sql):
            return False
        archived_sql = f"FROM feed_workbooks WHERE file_name LIKE 'archive/terminals_{file_date:%d%m%Y}%'"
        source_keys_sql = (
            "FROM terminal_history" if self.rows(archived_sql) else snapshot_sql
        )
        run_time_sql = f"TIMESTAMP '{run_time}'"
        self._merge(
            TERMINALS,
            sql.new_versions(TERMINALS, snapshot_sql, source_keys_sql, run_time_sql),
        )
        self._advance("terminals", f"TIMESTAMP '{file_date}'")
        return True

    def report(self, report_time: datetime) -> None:
        report_time_sql = f"TIMESTAMP '{report_time}'"
        events_sql = fraud_sql.report(
            fraud_sql.LATEST_TRANSACTIONS, report_time=report_time_sql
        )
        self.database.execute(
            f"INSERT INTO mart {events_sql} WHERE event_dt > {sql.mark('rep_fraud')}"
        )
        self._advance("rep_fraud", "SELECT max(event_dt) FROM mart")

    def assert_equals(self, warehouse: Warehouse) -> None:
        for entity in (*FACTS, *DIMENSIONS):
            assert_matches_sql(
                warehouse.read(entity), self.database, f"FROM {entity.table}"
            )
        assert_matches_sql(warehouse.mart.read(), self.database, "FROM mart")
        watermarks = warehouse.load_marks.read(
            dimension.name for dimension in DIMENSIONS
        )
        for table, watermark in (
            watermarks | warehouse.report_marks.read(["rep_fraud"])
        ).items():
            assert [(watermark,)] == self.rows(f"SELECT {sql.mark(table)}")

    def _append(self, entity, source_sql: str, file_date: date) -> None:
        batch_sql = f"FROM ({source_sql}) WHERE file_date = '{file_date}'"
        new_rows_sql = sql.rows_to_append_sql(
            batch_sql, entity.table, entity.key, ", ".join(entity.columns)
        )
        self.database.execute(f"INSERT INTO {entity.table} {new_rows_sql}")

    def _merge(self, dimension, versions_sql: str) -> None:
        merged_sql = sql.merged_history_sql(dimension, versions_sql)
        self.database.execute(
            f"CREATE OR REPLACE TABLE {dimension.table} AS {merged_sql}"
        )

    def _advance(self, table: str, watermark_sql: str) -> None:
        self.database.execute(
            f"""UPDATE load_marks SET last_update_dt = greatest(last_update_dt, ({watermark_sql}))
                WHERE schema_name = 'dwh' AND table_name = '{table}'"""
        )
