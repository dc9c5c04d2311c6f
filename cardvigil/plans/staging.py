"""The staging phase of a load, which overwrites each staging table with the current batch.

Rejected records are written to a quarantine table and deduplicated across runs.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, every, isnotnull, isnull, lit, when

from cardvigil.functions.measures import null_as_false
from cardvigil.functions.times import is_in_days, calendar_day, day_of, moment
from cardvigil.model import BLACKLIST, TERMINALS, TIME, TRANSACTIONS, Dimension, Entity
from cardvigil.operators.frames import empty_frame, union_by_name
from cardvigil.session import run_concurrently
from cardvigil.sources import transactions, workbooks
from cardvigil.sources.bank import BankSource
from cardvigil.sources.inbox import TERMINAL_FEED
from cardvigil.storage.quarantine import RESOLVED_SCHEMA, LineQuarantine
from cardvigil.storage.scratch import pin
from cardvigil.storage.tables import BatchTable
from cardvigil.storage.warehouse import Warehouse


class StagedWorkbooks(NamedTuple):
    """Staged ``rows`` with lineage columns, and the ``file_name`` of each rejected workbook."""

    rows: DataFrame
    refused: DataFrame
    whole_dates: tuple[date, ...] = ()


def get_line_quarantine(warehouse: Warehouse) -> LineQuarantine:
    return LineQuarantine(
        warehouse.quarantine("transaction_lines", transactions.REJECTED_SCHEMA),
        warehouse.quarantine("settled_lines", RESOLVED_SCHEMA),
        warehouse.ledger,
    )


def get_workbook_quarantine(warehouse: Warehouse, entity: Entity) -> BatchTable:
    return warehouse.quarantine(f"{entity.name}_workbooks", workbooks.REJECTED_SCHEMA)


def quarantine_lines(warehouse: Warehouse, parsed: DataFrame) -> None:
    get_line_quarantine(warehouse).rejected.append_new(
        transactions.get_invalid_lines(parsed)
    )


def clear(warehouse: Warehouse, entity: Entity) -> None:
    """Truncate an entity's staging table, and its key set if it has one."""
    key_sets = [warehouse.key_set(entity)] if isinstance(entity, Dimension) else []
    for table in (warehouse.staging(entity), *key_sets):
        table.replace(empty_frame(warehouse.spark, table.schema))


def stage_transactions(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Stage the valid lines and return them with lineage columns. Each line is parsed once."""
    parsed = pin(transactions.validate_lines(lines), "checked-lines")
    valid = transactions.get_valid_rows(parsed)
    steps = [
        lambda: warehouse.staging(TRANSACTIONS).replace(valid),
        lambda: quarantine_lines(warehouse, parsed),
    ]
    run_concurrently(warehouse.spark, steps)
    return valid


def stage_blacklist(warehouse: Warehouse, files: DataFrame) -> StagedWorkbooks:
    """Stage the blacklist rows that have a valid date, and reject unreadable files."""
    parsed = pin(workbooks.parse_blacklist(files), "blacklist-rows")
    valid = parsed.where(isnull("reason"))
    quarantine = get_workbook_quarantine(warehouse, BLACKLIST)
    steps = [
        lambda: warehouse.staging(BLACKLIST).replace(valid),
        lambda: quarantine.append_new(workbooks.get_rejected_rows(parsed)),
    ]
    run_concurrently(warehouse.spark, steps)
    rows = valid.select("file_name", "row_no", "file_date", *BLACKLIST.columns)
    return StagedWorkbooks(rows, workbooks.get_unreadable_files(parsed))


def stage_terminals(warehouse: Warehouse, files: DataFrame) -> StagedWorkbooks:
    """Stage all readable rows, and reject the files of any date that is not a complete snapshot.

    Terminals missing from a snapshot are deleted, so a date with an unreadable file or no terminals
    is rejected as an ``incomplete_snapshot``. A file that arrives after its date or a later one was
    applied is a ``late_part``, which only ``repairs.load_late_parts`` can backfill.
    """
    parsed = pin(workbooks.parse_terminals(files), "terminal-rows")
    readable = parsed.where(isnotnull("row_no"))
    last_applied_date = warehouse.ledger.last_file_date(TERMINAL_FEED)
    is_late = null_as_false(col("file_date") <= calendar_day(last_applied_date))
    is_complete = every(isnotnull("row_no")) & (count(TERMINALS.key) > 0) & ~is_late
    complete = (
        parsed.groupBy("file_date")
        .agg(is_complete.alias("whole"))
        .where("whole")
        .collect()
    )
    complete_dates = tuple(sorted(row.file_date for row in complete))
    reason = when(is_late, "late_part").otherwise("incomplete_snapshot").alias("reason")
    rejected = files.where(~is_in_days("file_date", complete_dates))
    rejected = rejected.select("file_name", "file_date", reason)
    quarantine = get_workbook_quarantine(warehouse, TERMINALS)
    steps = [
        lambda: warehouse.staging(TERMINALS).replace(readable),
        lambda: warehouse.key_set(TERMINALS).replace(readable),
        lambda: quarantine.append_new(
            union_by_name([workbooks.get_rejected_rows(parsed), rejected])
        ),
    ]
    run_concurrently(warehouse.spark, steps)
    rows = readable.select("file_name", "row_no", *TERMINALS.staging_schema.names)
    return StagedWorkbooks(rows, rejected.select("file_name"), complete_dates)


def keep_start(warehouse: Warehouse) -> None:
    """Save a baseline copy of the terminal history before the first snapshot is merged."""
    if not warehouse.terminals_at_start.exists():
        warehouse.terminals_at_start.replace(warehouse.read(TERMINALS))


def keep_snapshot(
    warehouse: Warehouse, load_no: int, rows: DataFrame, deletes_at: datetime | None
) -> None:
    """Save the terminal rows merged by a load so that the merge can be replayed."""
    delete_time = moment(deletes_at) if deletes_at else lit(None).cast(TIME)
    snapshot = rows.withColumns(
        {"file_date": day_of("update_dt"), "deletes_at": delete_time}
    )
    warehouse.applied_snapshots.write(load_no, snapshot)


def stage_changes(warehouse: Warehouse, source: BankSource) -> DataFrame:
    """Stage and return the rows of a bank table that changed since its watermark.

    The staging table uses the source's current schema. Columns that aren't stored are left null.
    """
    template = source.layout()
    staging = warehouse.staging(source.dimension)
    changes = source.changes(warehouse.load_marks.get(source.dimension.name))
    replace(staging, schema=template.schema).replace(union_by_name([template, changes]))
    return staging.read()


def stage_source(warehouse: Warehouse, source: BankSource) -> DataFrame:
    """Stage a bank table's changes and full key set, and return the changes.

    The keys are read second so that a row inserted between the two reads isn't treated as deleted.
    """
    changes = stage_changes(warehouse, source)
    warehouse.key_set(source.dimension).replace(source.keys())
    return changes
