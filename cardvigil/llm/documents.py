"""Shared Spark helpers for corpus operators: text cleaning, document keys, joins and sampling."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, pmod, xxhash64

from cardvigil.functions.measures import all_of

DOCUMENT_KEY = ("id", "fingerprint")
SAMPLE_HASH_RANGE = 2**62


def sanitize_text(column: Column | str) -> Column:
    """Coerce text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def build_document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Build a composite key of id and text hash that distinguishes documents with duplicate ids."""
    return {"id": col(id_column).cast("long"), "fingerprint": xxhash64(text_column)}


def make_temp_column_name() -> str:
    return f"_{uuid4().hex}"


def project(rows: DataFrame, **columns: Column) -> DataFrame:
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Append each field of a struct as a column, computing the struct only once."""
    temp_name = make_temp_column_name()
    rows = rows.withColumn(temp_name, struct)
    fields = rows.schema[temp_name].dataType.names
    return rows.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def attach(
    rows: DataFrame, results: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left join ``results`` to ``rows`` on ``keys`` and append its non-key columns.

    The join is null-safe, which also lets Spark split skewed partitions when there is a hot key.
    """
    left_key = make_temp_column_name()
    right_key = make_temp_column_name()
    payload = make_temp_column_name()
    value_columns = [name for name in results.columns if name not in keys]
    right = results.select(
        F.struct(*keys).alias(right_key), F.struct(*value_columns).alias(payload)
    )
    left = rows.withColumn(
        left_key, F.struct(*[key.alias(name) for name, key in keys.items()])
    )
    condition = all_of(
        col(left_key)[name].eqNullSafe(col(right_key)[name]) for name in keys
    )
    return with_struct_fields(left.join(right, condition, "left"), col(payload)).drop(
        left_key, right_key, payload
    )


def take_bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``limit`` distinct rows."""
    row_hash = pmod(xxhash64(lit("sample"), *rows.columns), lit(SAMPLE_HASH_RANGE))
    fraction = min(1.0, limit / max(rows.count(), 1))
    sample = (
        rows.where(row_hash < int(fraction * SAMPLE_HASH_RANGE))
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
    )
    return sample.repartition(rows.sparkSession.sparkContext.defaultParallelism)
