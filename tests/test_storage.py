"""Tests for tables, watermarks and scratch storage under reruns and failures."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from cardvigil.model import (
    INITIAL_WATERMARK,
    LONG,
    WATERMARKS_SCHEMA,
    TIME,
    build_schema,
)
from cardvigil.session import run_concurrently
from cardvigil.sources.export import Export
from cardvigil.storage.control import WatermarkTable
from cardvigil.storage.scratch import (
    pin,
    checkpoint_result,
    scratch_path,
    temporary_pins,
)
from cardvigil.storage.tables import BatchTable, OverwriteTable, SnapshotTable
from cardvigil.storage.warehouse import Warehouse
from tests.support import assert_same_rows, at, frame, settings

SCHEMA = build_schema(time=TIME, value=LONG)
FIRST = (at("1 10:00"), 1)
SECOND = (at("2 10:00"), 2)
UNDATED = (None, 3)


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, values, SCHEMA)


def test_failed_replace_preserves_last_snapshot(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(FIRST))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("value", expr("value DIV 0")))
    assert_same_rows(table.read(), [FIRST])
    table.replace(table.read().union(rows(SECOND)))
    assert_same_rows(table.read(), [FIRST, SECOND])


def test_retried_batch_overwrites_previous_attempt(spark, tmp_path, rows):
    table = BatchTable(spark, str(tmp_path), SCHEMA, by_day="time", base=rows(FIRST))
    table.write(1, rows(FIRST, SECOND))
    table.write(1, rows(SECOND, UNDATED))
    assert_same_rows(table.read(), [FIRST, SECOND, UNDATED])
    assert_same_rows(table.read_before(1), [FIRST])
    assert_same_rows(table.read([date(2024, 3, 1)]), [FIRST])
    assert table.written_days() == [date(2024, 3, 2)]


def test_day_partitions_are_read_and_overwritten_independently(spark, tmp_path, rows):
    table = OverwriteTable(spark, str(tmp_path / "table"), SCHEMA, by_day="time")
    table.replace(rows(FIRST, SECOND, UNDATED, (at("3"), 4)))
    partition_df = table.read([date(2024, 3, 2)])
    assert_same_rows(partition_df, [SECOND])
    assert {Path(file).parent.name for file in partition_df.inputFiles()} == {
        "day=2024-03-02"
    }

    original_files = set(tmp_path.glob("table/day=2024-03-01/*"))
    table.replace_days(rows((at("2"), 5)), [date(2024, 3, 2), date(2024, 3, 3)])
    assert_same_rows(table.read(), [FIRST, (at("2"), 5), UNDATED])
    assert set(tmp_path.glob("table/day=2024-03-01/*")) == original_files


def test_batch_table_accepts_appends_after_replace(spark, tmp_path, rows):
    table = BatchTable(spark, str(tmp_path), SCHEMA, by_day="time", base=rows(FIRST))
    table.append(rows(SECOND))
    for _ in range(2):
        table.replace(table.read().where("value != 1"))
    table.append_new(rows(SECOND, UNDATED))
    table.append_new(rows(UNDATED))
    assert_same_rows(table.read(), [SECOND, UNDATED])


def test_watermarks_only_advance_and_other_schemas_are_unchanged(spark, tmp_path):
    stored = [
        ("dwh", "a", at("5")),
        ("dwh", "b", None),
        ("dwh", "c", at("5")),
        ("x", "a", at("9")),
    ]
    base = frame(spark, stored, WATERMARKS_SCHEMA)
    watermarks = WatermarkTable(
        SnapshotTable(spark, str(tmp_path), WATERMARKS_SCHEMA, base=base)
    )
    assert watermarks.read("abd") == {
        "a": at("5"),
        "b": INITIAL_WATERMARK,
        "d": INITIAL_WATERMARK,
    }
    watermarks.advance({"a": at("4"), "b": at("6"), "c": None, "d": at("7")})
    advanced = [("dwh", "b", at("6")), ("dwh", "d", at("7"))]
    assert_same_rows(watermarks.table.read(), [stored[0], *stored[2:], *advanced])


def test_warehouse_copy_rejects_non_empty_directory(spark, tmp_path, dirty_export):
    (tmp_path / "something").touch()
    with pytest.raises(FileExistsError):
        Warehouse.copy_of(Export(spark, dirty_export), str(tmp_path))


def test_temporary_pins_removes_only_checkpoints_created_in_scope(spark, rows):
    def get_checkpoint_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    retained_dir = get_checkpoint_dir(pin(rows(FIRST)))
    with temporary_pins(spark):
        (temporary_dir,) = run_concurrently(
            spark, [lambda: get_checkpoint_dir(pin(rows(FIRST)))]
        )
    assert retained_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert retained_dir.exists() and not temporary_dir.exists()


def test_result_is_readable_after_intermediate_checkpoints_are_removed(
    spark, rows, tmp_path
):
    result = checkpoint_result(spark, lambda: pin(rows(FIRST), tmp_path.name), "result")
    assert_same_rows(result, [FIRST])
    assert not list(Path(scratch_path(spark, "any")).parent.glob(f"{tmp_path.name}-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, applicationId="1", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")
