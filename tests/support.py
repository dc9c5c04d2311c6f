"""Helpers for comparing Spark and DuckDB results and building test tables and workbooks."""

from __future__ import annotations

import html
import io
import os
import re
import zipfile
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardvigil import model
from cardvigil.operators.periods import MAX_VERSIONS_SETTING
from cardvigil.operators.skew import MAX_GROUP_ROWS_SETTING
from cardvigil.sources.export import Export
from cardvigil.storage.tables import Table

SCHEMAS = {
    "transaction_lines": model.LINES_SCHEMA,
    "feed_workbooks": model.WORKBOOKS_SCHEMA,
    "repaired_lines": model.REPAIRS_SCHEMA,
    "late_workbooks": model.WORKBOOKS_SCHEMA,
    "load_marks": model.WATERMARKS_SCHEMA,
    **{entity.table: entity.schema for entity in model.FACTS},
    **{dimension.table: dimension.history_schema for dimension in model.DIMENSIONS},
    **{
        f"bank_{dimension.name}": dimension.source_schema
        for dimension in model.BANK_DIMENSIONS
    },
}

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Force small tables to use the query plans for skewed keys and tables too large to broadcast.
LARGE_SCALE_SETTINGS = NO_BROADCASTS | {
    MAX_GROUP_ROWS_SETTING: "3",
    MAX_VERSIONS_SETTING: "1",
}


def data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def at(text: str) -> datetime:
    """Parse ``day`` or ``day HH:MM[:SS]`` as a datetime in March 2024."""
    day, _, time = text.partition(" ")
    return datetime.fromisoformat(f"2024-03-{int(day):02} {time or '00:00'}")


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class SimulatedCrash(Exception):
    pass


@contextmanager
def crashing_at(folder: str):
    """Fail writes to ``folder`` in the current context only, and assert that the block raises."""
    original_save = Table._save
    should_fail = ContextVar("doomed", default=False)
    should_fail.set(True)

    def save_or_fail(table, df, target, **options):
        if should_fail.get() and folder in target:
            raise SimulatedCrash(target)
        original_save(table, df, target, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_save", save_or_fail)
        yield


@contextmanager
def counting_reads(spark: SparkSession, folder: str):
    """Yield an accumulator that counts the transaction rows the block reads from an export."""
    original_read = Export.read
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_and_count(export, entity):
        df = original_read(export, entity)
        if entity is model.TRANSACTIONS and export.folder.endswith(folder):
            return df.mapInArrow(count_rows, df.schema)
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Export, "read", read_and_count)
        yield rows_read


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def arrow_table(rows: Sequence[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_export(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write an export with the given rows. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.pop(name, []), schema), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def make_file_lines(file_name: str, *lines: str) -> list[tuple]:
    """Build ``transaction_lines`` rows for a file with a header and the given lines."""
    return [
        (file_name, line_no, line)
        for line_no, line in enumerate(["header", *lines], start=1)
    ]


def to_multiset(rows: DataFrame | Sequence[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(
    actual: DataFrame | Sequence, expected: DataFrame | Sequence
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected, such as {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(result: DataFrame | pa.Table, database, sql: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    expected = database.sql(sql).to_arrow_table()
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    tables = actual, expected
    assert_same_rows(
        *[list(zip(*table.select(exact_cols).to_pydict().values())) for table in tables]
    )
    for name in float_cols:
        actual_sorted, expected_sorted = (
            table.sort_by([(column, "ascending") for column in exact_cols])
            for table in tables
        )
        assert actual_sorted[name].to_pylist() == pytest.approx(
            expected_sorted[name].to_pylist(), 1e-9, 1e-15
        )
    return actual.num_rows


def open_database(folder: str):
    """Load an export into a new DuckDB database, parsing its workbooks into ``sheet_cells``."""
    database = duckdb.connect()
    for name in SCHEMAS:
        database.execute(f"CREATE TABLE {name} AS FROM '{folder}/{name}.parquet'")
    unpack_workbooks(database)
    return database


def unpack_workbooks(database) -> None:
    workbooks = database.sql("FROM feed_workbooks").fetchall()
    cells = [
        (name, *row)
        for name, content in workbooks
        for row in _parse_workbook_with_regex(content)
    ]
    text_fields = dict.fromkeys("abcd", model.TEXT)
    schema = model.build_schema(
        file_name=model.TEXT, row_no=model.INT, **text_fields, number=model.INT
    )
    database.register("skimmed", arrow_table(cells, schema))
    database.execute(
        "CREATE OR REPLACE TABLE sheet_cells AS SELECT *, number = 1 AS a_is_number FROM skimmed"
    )


def _parse_workbook_with_regex(content: bytes) -> list[tuple]:
    """Parse a workbook with regexes as an independent reference. Supports only simple XML."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            parts = {name: archive.read(name).decode() for name in archive.namelist()}
    except zipfile.BadZipFile:
        return [(None,) * 6]

    def extract_text(xml: str) -> str | None:
        return html.unescape(re.sub("<[^>]*>", "", xml)) or None

    rel_id = re.search('<sheet [^>]*r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall("<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""))
    rows = {}
    for column, row_no, attrs, body in re.findall(
        r'<c r="([A-D])(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"]
    ):
        cells = rows.setdefault(int(row_no), {})
        cells[column] = extract_text(
            shared_strings[int(extract_text(body))] if 't="s"' in attrs else body
        )
        cells[f"{column} number"] = int("t=" not in attrs)
    return [
        (row_no, *map(cells.get, [*"ABCD", "A number"]))
        for row_no, cells in rows.items()
    ]


SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook(*rows: Sequence) -> bytes:
    """Build an XLSX file with a header and the given rows, omitting cells that are None."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{html.escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        cells = [
            render_cell(f"{column}{row_no}", value)
            for column, value in zip("ABCDE", values)
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return make_workbook_from_xml(
        "".join(render_row(*pair) for pair in enumerate([["header"], *rows], start=1))
    )


def make_workbook_from_xml(rows_xml: str, shared_xml: str = "") -> bytes:
    """Build an XLSX file with the given XML in its first sheet, deliberately stored as sheet2.xml."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = [
            f'<Relationship Id="rId{index}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets, start=1)
        ]
        return f'<Relationships xmlns="urn:links">{"".join(elements)}</Relationships>'

    def render_sheet(sheet_data: str) -> str:
        return f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>"

    sheets_xml = '<sheets><sheet name="data" r:id="rId2"/><sheet name="notes" r:id="rId1"/></sheets>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}">{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "worksheets/sheet2.xml"),
            ("sharedStrings", "/xl/sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet(
            '<row r="2"><c r="A2"><v>1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": render_sheet(rows_xml),
        "xl/sharedStrings.xml": f"<sst {SPREADSHEET_XMLNS}>{shared_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
