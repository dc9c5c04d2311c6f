"""Decode the first sheet of XLSX files into string cell values inside Spark tasks.

This is the only Python code that runs on executors. The module is pickled by value, so it must not
import anything from this package. Type conversion and validation are left to Spark expressions.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa

SHEET_ROWS_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "file_date": pa.date32(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "is_number": pa.list_(pa.bool_()),
    }
)

# Exceptions raised for a corrupt archive, malformed XML or a missing part.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_workbooks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Decode files into sheet rows. An unreadable file yields one row with a null ``row_no``."""
    for batch in batches:
        for i in range(batch.num_rows):
            (file,) = batch.slice(i, 1).to_pylist()
            try:
                rows = list(_iter_sheet_rows(file.pop("content"), width))
            except READ_ERRORS:
                rows = [{}]
            yield pa.RecordBatch.from_pylist(
                [file | row for row in rows], SHEET_ROWS_SCHEMA
            )


def _iter_sheet_rows(content: bytes, width: int) -> Iterator[dict]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook = _links(archive, "")["officeDocument"]
    rels = _links(archive, workbook)
    first_sheet = ElementTree.fromstring(archive.read(workbook)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    shared_strings = []
    if "sharedStrings" in rels:
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(archive, rels["sharedStrings"], "si")
        ]

    row_no = 0
    for row in _iter_elements(archive, rels[rel_id], "row"):
        row_no = int(row.get("r", row_no + 1))
        cells = [None] * width
        is_number = [False] * width
        col_index = -1
        for cell in row.iterfind("{*}c"):
            col_index = _column_index(cell.get("r")) if cell.get("r") else col_index + 1
            if 0 <= col_index < width:
                cells[col_index] = _cell_text(cell, shared_strings) or None
                is_number[col_index] = cell.get("t", "n") == "n"
        yield {"row_no": row_no, "cells": cells, "is_number": is_number}


def _links(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _column_index(cell_ref: str) -> int:
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = 26 * index + ord(letter) - ord("A") + 1
    return index - 1


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is")))
    value = cell.findtext("{*}v")
    return shared_strings[int(value)] if value and cell.get("t") == "s" else value


def _extract_text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, skipping phonetic runs and decoding ``_xHHHH_`` escapes."""
    text = "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
    unescaped = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return unescaped.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
