"""Column expressions for SCD Type 2 versions. Validity intervals are inclusive at both ends."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col

from cardvigil.functions.measures import any_of
from cardvigil.functions.times import moment, plus_seconds
from cardvigil.model import NOT_DELETED, OPEN_END_TIME


def is_open() -> Column:
    return col("effective_to") == moment(OPEN_END_TIME)


def not_deleted() -> Column:
    return col("deleted_flg") == NOT_DELETED


def is_live() -> Column:
    return is_open() & not_deleted()


def is_valid_at(timestamp: Column) -> Column:
    return not_deleted() & timestamp.between(col("effective_from"), col("effective_to"))


def compute_effective_to(next_start: Column | str) -> Column:
    """Return one second before the next version starts, or ``OPEN_END_TIME`` if there is none."""
    return coalesce(plus_seconds(next_start, -1), moment(OPEN_END_TIME))


def any_field_differs(new: Column, old: Column, fields: Iterable[str]) -> Column:
    """Return whether two structs differ in any of the given fields, using null-safe equality."""
    return any_of(~new[field].eqNullSafe(old[field]) for field in fields)
