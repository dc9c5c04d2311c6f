"""Incremental extracts from the bank's card, account and client tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from cardvigil.functions.times import moment
from cardvigil.model import CLIENTS, Dimension


class MissingColumnsError(ValueError):
    """Raised when a source table lacks required columns, as loading it would erase their values."""

    def __init__(self, dimension: Dimension, columns: Sequence[str]):
        super().__init__(
            f"The source of {dimension.name} has no column {', '.join(columns)}."
        )
        self.columns = columns


class BankSource(Protocol):
    """An operational table that holds only current state and uses hard deletes."""

    dimension: Dimension

    def layout(self) -> DataFrame:
        """Return an empty staging DataFrame based on the source's actual columns and types."""

    def changes(self, watermark: datetime) -> DataFrame:
        """Return staging rows for records changed strictly after the watermark."""

    def keys(self) -> DataFrame:
        """Return all keys in the source, including those of unchanged rows."""


@dataclass(frozen=True)
class DataFrameSource:
    """A ``BankSource`` backed by a DataFrame."""

    dimension: Dimension
    rows: DataFrame

    def __post_init__(self):
        _require_columns(self.dimension, self.rows)

    def layout(self) -> DataFrame:
        return select_staging_columns(self.dimension, self.rows)

    def changes(self, watermark: datetime) -> DataFrame:
        changes_df = to_staging_rows(self.rows.where(changed_after(watermark)))
        return changes_df.select(*self.dimension.staging_schema.names)

    def keys(self) -> DataFrame:
        return self.rows.select(self.dimension.key)


def _require_columns(dimension: Dimension, source_df: DataFrame) -> None:
    if missing := [
        name for name in dimension.source_schema.names if name not in source_df.columns
    ]:
        raise MissingColumnsError(dimension, missing)


def select_staging_columns(dimension: Dimension, source_df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the dimension's staging columns.

    Clients keep every source column except ``create_dt``. Cards and accounts keep only the
    columns in their staging schema.
    """
    _require_columns(dimension, source_df)
    empty_df = source_df.drop("create_dt").limit(0)
    return (
        empty_df
        if dimension is CLIENTS
        else empty_df.select(*dimension.staging_schema.names)
    )


def change_time() -> Column:
    """Return a row's update timestamp, falling back to its creation timestamp."""
    return coalesce("update_dt", "create_dt")


def changed_after(watermark: datetime) -> Column:
    """Express ``change_time() > watermark`` without ``coalesce`` to allow predicate pushdown."""
    updated = col("update_dt")
    created = col("create_dt")
    return (updated > moment(watermark)) | (
        updated.isNull() & (created > moment(watermark))
    )


def to_staging_rows(source_df: DataFrame) -> DataFrame:
    """Set ``update_dt`` to each row's change time and drop ``create_dt``."""
    return source_df.withColumn("update_dt", change_time()).drop("create_dt")
