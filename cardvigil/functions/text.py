"""String helpers matching the bank's systems, which treat empty strings as null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, rtrim, when


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def strip_padding(text: Column | str) -> Column:
    """Trim trailing spaces, returning null if the result is empty."""
    return empty_to_null(rtrim(text))


def full_name() -> Column:
    """Concatenate last name, first name and patronymic. A null part keeps its separator."""
    parts = [
        coalesce(part, lit("")) for part in ("last_name", "first_name", "patronymic")
    ]
    return concat_ws(" ", *parts)
