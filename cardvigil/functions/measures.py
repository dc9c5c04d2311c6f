"""Predicates and aggregate expressions for card operations."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cardvigil.model import REJECT, SUCCESS, TOTAL


def succeeded() -> Column:
    return col("oper_result") == SUCCESS


def rejected(result_column: str = "oper_result") -> Column:
    return col(result_column) == REJECT


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def sum_successful_amounts() -> Column:
    return total(when(succeeded(), col("amt")))
