"""Source tests using real files and an embedded database. The corrupt files are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from cardvigil.model import ACCOUNTS, OPEN_END_TIME, TRANSACTIONS
from cardvigil.plans.load import Load
from cardvigil.queries.workspace import create_empty_warehouse
from cardvigil.sources import inbox as deliveries
from cardvigil.sources.bank import DataFrameSource
from cardvigil.sources.export import Export
from cardvigil.sources.workbooks import parse_blacklist, read_sheet_rows
from tests.support import (
    assert_same_rows,
    at,
    frame,
    make_workbook_from_xml,
    get_physical_plan,
    settings,
    make_workbook,
)


def workbooks(spark, **files: bytes | None):
    rows = [(name, date(2024, 3, 1), content) for name, content in files.items()]
    return frame(spark, rows, "file_name string, file_date date, content binary")


def test_parses_common_xlsx_cell_encodings(spark):
    shared_strings = (
        "<si><r><t>Ёт</t></r><r><t>он </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    rows_xml = """
        <row r="1"><c r="A1"><v>1</v></c></row>
        <row r="3"><c r="A3" t="s"><v>0</v></c><c r="C3" t="str"><f>x</f><v>a&amp;b</v></c></row>
        <row><c t="s"><v>1</v></c><c t="inlineStr"><is><t>a_x000D__x005F_x0041_</t></is></c></row>
        <row r="5"><c r="A5"/><c r="AA5"><v>beyond the columns</v></c></row>"""
    result = read_sheet_rows(
        workbooks(spark, book=make_workbook_from_xml(rows_xml, shared_strings)), 3
    ).collect()
    assert {row.row_no: row.cells for row in result} == {
        3: ["Ётон ", None, "a&b"],
        4: [None, "a\r_x0041_", None],
    }


def test_corrupt_workbooks_are_flagged_unreadable_without_affecting_others(spark):
    valid_workbook = make_workbook(
        (45352, "p1"), ("2024-03-02", None), ("45352", "p3"), (None, "p4")
    )
    first_row = '<row r="2"><c r="A2"><v>45352</v></c></row>'
    corrupt_workbooks = {
        "empty": b"",
        "absent": None,
        "cut_off": valid_workbook[: len(valid_workbook) // 2],
        "bad_xml": make_workbook_from_xml(first_row + "<row>"),
        "lost_text": make_workbook_from_xml(
            first_row + '<row r="3"><c r="A3" t="s"><v>5</v></c></row>'
        ),
    }
    result = parse_blacklist(workbooks(spark, good=valid_workbook, **corrupt_workbooks))
    assert_same_rows(
        result.select("file_name", "passport_num", "entry_dt", "reason"),
        [
            ("good", "p1", at("1"), None),
            ("good", None, at("2"), None),
            ("good", "p3", None, "bad_date"),
            ("good", "p4", None, "bad_date"),
            *[(name, None, None, "unreadable") for name in corrupt_workbooks],
        ],
    )


def test_folder_manifest_orders_by_date_and_includes_empty_files(spark, tmp_path):
    expected = {
        "terminals_01042024.xlsx": ("pending", False),
        "terminals_31032024 a+b%.xlsx": ("pending", True),
        "terminals_30032024.xlsx": ("loaded", False),
        "terminals.xlsx": ("undated", False),
    }
    (tmp_path / "archive").mkdir()
    for name in [
        *expected,
        "archive/terminals_30032024.xlsx.backup",
        "Terminals_01032024.xlsx",
    ]:
        (tmp_path / name).touch()
    files = deliveries.build_manifest(deliveries.FolderInbox(spark, str(tmp_path)))
    result = deliveries.flag_next_files(files, files.file_status == "pending").collect()
    assert {row.file_name: (row.file_status, row.is_next) for row in result} == expected


def test_small_workbooks_are_coalesced_to_default_parallelism(spark, tmp_path):
    for number in range(400):
        (tmp_path / f"terminals_01032024_{number}.xlsx").write_bytes(b"x")
    inbox = deliveries.FolderInbox(spark, str(tmp_path))
    result = inbox.workbooks(deliveries.list_pending_files(inbox))
    assert f"Coalesce {spark.sparkContext.defaultParallelism}" in get_physical_plan(
        result
    )
    assert result.where("content IS NOT NULL").count() == 400


def test_archived_dates_does_not_list_pending_files(spark, tmp_path, monkeypatch):
    (tmp_path / "archive").mkdir()
    for name in ("terminals_02032024.xlsx", "archive/terminals_01032024.xlsx.backup"):
        (tmp_path / name).touch()
    original_scan = deliveries.FolderInbox._scan
    scanned_folders = []

    def scan_spy(inbox, *args):
        scanned_folders.append(inbox.folder)
        return original_scan(inbox, *args)

    monkeypatch.setattr(deliveries.FolderInbox, "_scan", scan_spy)
    dates = deliveries.archived_dates(
        deliveries.FolderInbox(spark, str(tmp_path)), "terminals"
    )
    assert [day.isoformat() for day in dates] == ["2024-03-01"]
    assert str(tmp_path) not in scanned_folders


def test_lines_are_numbered_across_splits_and_end_only_at_line_feeds(spark, tmp_path):
    lines = [f"строка\r{number}" if number % 7 else "" for number in range(1, 501)]
    files = {
        "transactions_01032024 a+b.txt": "\n",
        "transactions_01032024_c.txt": "\r\n",
    }
    for name, line_ending in files.items():
        (tmp_path / name).write_bytes(line_ending.join(lines).encode())
    inbox = deliveries.FolderInbox(spark, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        result = inbox.lines(deliveries.list_pending_files(inbox)).drop("file_date")
    assert_same_rows(
        result, [(name, *pair) for name in files for pair in enumerate(lines, start=1)]
    )


def test_change_filter_is_pushed_down_to_parquet_scan(spark, dirty_export):
    changes = Export(spark, dirty_export).changes(ACCOUNTS)
    assert "PushedFilters: [Or(GreaterThan(update_dt" in get_physical_plan(changes)


def test_column_changed_to_date_type_is_staged_as_date_and_loads(spark):
    accounts_df = frame(
        spark, [("a", at("9"), "c", at("1"), None)], ACCOUNTS.source_schema
    )
    source = DataFrameSource(
        ACCOUNTS, accounts_df.withColumn("valid_to", accounts_df.valid_to.cast("date"))
    )
    warehouse = create_empty_warehouse(spark)
    Load(warehouse, at("2"), sources=[source]).run()
    assert (
        warehouse.staging(ACCOUNTS).stored_schema()["valid_to"].dataType.typeName()
        == "date"
    )
    assert_same_rows(
        warehouse.read(ACCOUNTS), [("a", at("9"), "c", at("1"), OPEN_END_TIME, "N")]
    )
