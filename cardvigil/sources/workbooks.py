"""Parsers for the workbook feeds: daily full terminal snapshots and month-to-date blacklists."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, isnotnull, isnull, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from cardvigil.functions.parsing import parse_date, parse_serial_date
from cardvigil.functions.times import to_midnight
from cardvigil.model import DAY, INT, TERMINALS, TEXT, build_schema
from cardvigil.sources import xlsx

cloudpickle.register_pickle_by_value(xlsx)

UNREADABLE_REASON = "unreadable"

REJECTED_SCHEMA = build_schema(
    file_name=TEXT, row_no=INT, file_date=DAY, reason=TEXT, cells=ArrayType(TEXT)
)


def read_sheet_rows(workbooks_df: DataFrame, width: int) -> DataFrame:
    """Read the first ``width`` columns of the data rows in each workbook's first sheet.

    Workbooks aren't splittable, so files are repartitioned across all cores before decoding. An
    unreadable workbook produces a single row with a null ``row_no``.
    """
    num_partitions = workbooks_df.sparkSession.sparkContext.defaultParallelism
    decode = partial(xlsx.decode_workbooks, width=width)
    return (
        workbooks_df.select("file_name", "file_date", "content")
        .repartition(num_partitions, "file_name")
        .mapInArrow(decode, from_arrow_schema(xlsx.SHEET_ROWS_SCHEMA))
        .where(isnull("row_no") | ((col("row_no") != 1) & exists("cells", isnotnull)))
    )


def _rejection_reason(is_invalid: Column, reason: str) -> Column:
    return when(isnull("row_no"), UNREADABLE_REASON).when(is_invalid, reason)


def parse_terminals(workbooks_df: DataFrame) -> DataFrame:
    """Parse terminal rows, setting a ``reason`` on invalid ones.

    ``update_dt`` is set to the start of the file date.
    """
    cells = {name: col("cells")[i] for i, name in enumerate(TERMINALS.columns)}
    return (
        read_sheet_rows(workbooks_df, len(cells))
        .withColumns({**cells, "update_dt": to_midnight("file_date")})
        .withColumn("reason", _rejection_reason(isnull(TERMINALS.key), "no_id"))
    )


def parse_blacklist(workbooks_df: DataFrame) -> DataFrame:
    """Parse the blacklist's date and passport columns, setting a ``reason`` on invalid rows."""
    raw_date = col("cells")[0]
    passport = col("cells")[1]
    day = when(col("is_number")[0], parse_serial_date(raw_date)).otherwise(
        parse_date(raw_date)
    )
    return (
        read_sheet_rows(workbooks_df, 2)
        .withColumns({"passport_num": passport, "entry_dt": to_midnight(day)})
        .withColumn("reason", _rejection_reason(isnull("entry_dt"), "bad_date"))
    )


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(isnotnull("reason")).select(*REJECTED_SCHEMA.names)


def get_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(col("reason") == UNREADABLE_REASON).select("file_name")


def fingerprint() -> Column:
    """Return a hash of a workbook's file name and content."""
    return xxhash64("file_name", "content")
