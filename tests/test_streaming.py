"""Streaming tests for out-of-order micro-batches, restarts and replay of already written batches."""

from __future__ import annotations
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardvigil.fraud.context import city_timeline, holder_timeline
from cardvigil.fraud.rules import BLOCKED_PASSPORT, DIFFERENT_CITIES
from cardvigil.model import TRANSACTIONS
from cardvigil.plans.staging import get_line_quarantine, get_workbook_quarantine
from cardvigil.queries import streams_sql
from cardvigil.sources.export import MAX_BATCH_BYTES_SETTING, Export
from cardvigil.sources.inbox import FolderInbox
from cardvigil.storage.tables import MAX_BATCHES_SETTING
from cardvigil.streaming import monitors
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    settings,
)


@pytest.fixture(autouse=True)
def folding_all_the_time(spark):
    with settings(spark, {MAX_BATCHES_SETTING: "1"}):
        yield


def make_file_stream(spark, folder: Path, batches: list[list], schema):
    folder.mkdir()
    for batch_index, rows in enumerate(batches):
        pq.write_table(arrow_table(rows, schema), folder / f"{batch_index}.parquet")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(folder))
    )


def write_feed_files(
    export: Export, folder: Path, *name_substrings: str
) -> FolderInbox:
    """Write the export's feed files whose names contain any of the given substrings."""
    lines = pq.read_table(f"{export.folder}/transaction_lines.parquet").to_pylist()
    lines.sort(key=lambda row: (row["file_name"], row["line_no"]))
    files = {
        name: "".join(row["line"] + "\n" for row in rows).encode()
        for name, rows in groupby(lines, key=lambda row: row["file_name"])
    }
    for workbook in pq.read_table(
        f"{export.folder}/feed_workbooks.parquet"
    ).to_pylist():
        files[workbook["file_name"]] = workbook["content"]
    (folder / "archive").mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        if (
            any(substring in name for substring in name_substrings)
            and not (folder / name).exists()
        ):
            (folder / name).write_bytes(content)
    return FolderInbox(export.spark, str(folder))


MONITORS = {
    monitors.CityMonitor: ([city_timeline], streams_sql.CITY_HOPS),
    monitors.GuessingMonitor: ([], streams_sql.GUESSING_ALERTS),
    monitors.RejectWindowMonitor: ([], streams_sql.REJECT_WINDOWS),
    monitors.BurstMonitor: ([], streams_sql.CARD_BURSTS),
    monitors.DocumentMonitor: ([holder_timeline], streams_sql.DOCUMENT_ALERTS),
}


def test_backlog_is_processed_in_multiple_batches(
    spark, dirty_export, dirty_database, tmp_path
):
    facts = pq.read_table(f"{dirty_export}/fact_transactions.parquet")
    num_files = 3
    (folder := tmp_path / "fact_transactions.parquet").mkdir()
    for file_index in range(num_files):
        pq.write_table(
            facts.take(list(range(file_index, len(facts), num_files))),
            folder / f"{file_index}",
        )
    monitor = monitors.GuessingMonitor(spark, f"{tmp_path}/job")
    with settings(spark, {MAX_BATCH_BYTES_SETTING: "1"}):
        monitor.drain(
            Export(spark, str(tmp_path)).stream(TRANSACTIONS.table, TRANSACTIONS.schema)
        )
    assert monitor.evidence.last_number() == num_files - 1
    assert_matches_sql(
        monitor.alerts.read(), dirty_database, streams_sql.GUESSING_ALERTS
    )
