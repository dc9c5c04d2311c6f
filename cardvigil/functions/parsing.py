"""Strict parsers for values in feed files. Malformed values become null."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

from cardvigil.model import AMOUNT

# Date, timestamp and amount formats used by the feeds.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
AMOUNT_PATTERN = r"-?[0-9]+(?:[,.][0-9]+)?"

# Day 0 for spreadsheet serial dates.
SERIAL_EPOCH = date(1899, 12, 30)


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return _null_unless_matches(text, TIME_PATTERN).try_cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``."""
    return _null_unless_matches(text, DATE_PATTERN).try_cast("date")


def parse_any_time(text: Column) -> Column:
    """Parse a timestamp from ``yyyy-MM-dd`` or ``dd.MM.yyyy``, with optional ``HH:mm:ss``."""
    iso_text = regexp_replace(text, r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})", "$3-$2-$1")
    return coalesce(parse_time(iso_text), parse_date(iso_text).cast("timestamp_ntz"))


def parse_amount(text: Column) -> Column:
    """Parse an amount with a decimal comma or point, rounding to cents, half away from zero."""
    return translate(_null_unless_matches(text, AMOUNT_PATTERN), ",", ".").try_cast(
        AMOUNT
    )


def parse_serial_date(text: Column) -> Column:
    """Parse a spreadsheet serial date, discarding the fractional time of day."""
    serial = text.try_cast("double")
    min_serial = (date.min - SERIAL_EPOCH).days
    max_serial = (date.max - SERIAL_EPOCH).days
    days = when((serial >= min_serial) & (serial < max_serial + 1), floor(serial))
    return date_add(lit(SERIAL_EPOCH), days.cast("int"))


def parse_file_date(file_name: Column) -> Column:
    """Parse the first sequence of digits in a file name as a ``ddMMyyyy`` date."""
    digits = regexp_extract(file_name, "[0-9]+", 0)
    return parse_date(regexp_replace(digits, r"\A(..)(..)(....)\z", "$3-$2-$1"))
