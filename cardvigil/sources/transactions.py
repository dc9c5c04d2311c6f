"""Parsing and validation of the daily transaction files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    size,
    split,
    when,
)

from cardvigil.functions.measures import any_of
from cardvigil.functions.parsing import parse_amount, parse_time
from cardvigil.functions.text import empty_to_null
from cardvigil.model import LONG, TEXT, TRANSACTION_WIDTHS, TRANSACTIONS, build_schema

# Fields map by position to columns of the declared transaction schema. There is no schema
# inference, fields are never quoted, and header names are ignored.
SEPARATOR = ";"
FILE_COLUMNS = (
    "trans_id",
    "trans_date",
    "amt",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)

LINEAGE_COLUMNS = ("file_name", "line_no", "file_date")
REJECTED_SCHEMA = build_schema(file_name=TEXT, line_no=LONG, reason=TEXT, line=TEXT)


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Skip the header, split each line into string columns, and add its ``field_count``."""
    fields = col("fields")
    string_cols = {
        name: empty_to_null(get(fields, i)) for i, name in enumerate(FILE_COLUMNS)
    }
    return (
        lines_df.where(col("line_no") != 1)
        .withColumn("fields", split("line", SEPARATOR))
        .withColumns({"field_count": size(fields), **string_cols})
        .drop("fields")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse data lines into typed columns, setting ``reason`` to the first failed check, if any.

    Lines are split manually because Spark's CSV reader skips blank lines and accepts amounts with
    thousands separators, both of which must be reported to the sender.
    """
    too_long = any_of(
        length(name) > width for name, width in TRANSACTION_WIDTHS.items()
    )
    reason = (
        when(col("field_count") != len(FILE_COLUMNS), "field_count")
        .when(isnotnull("time_text") & isnull("trans_date"), "bad_time")
        .when(isnotnull("amount_text") & isnull("amt"), "bad_amount")
        .when(too_long, "too_long")
    )
    typed_cols = {
        "trans_date": parse_time(col("time_text")),
        "amt": parse_amount(col("amount_text")),
    }
    return (
        split_fields(lines_df)
        .withColumnsRenamed({"trans_date": "time_text", "amt": "amount_text"})
        .withColumns(typed_cols)
        # The explode blocks predicate pushdown, which would parse each line multiple times.
        .withColumn("reason", explode(array(reason)))
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines and select the columns that ``get_valid_rows`` and ``get_invalid_lines`` need.

    The raw text is kept only for invalid lines.
    """
    raw_line = when(isnotnull("reason"), col("line")).alias("line")
    return parse_lines(lines_df).select(
        *LINEAGE_COLUMNS, *TRANSACTIONS.columns, "reason", raw_line
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(isnull("reason")).select(
        *LINEAGE_COLUMNS, *TRANSACTIONS.columns
    )


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(isnotnull("reason")).select(*REJECTED_SCHEMA.names)
