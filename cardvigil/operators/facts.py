"""Insert-only fact loading: deduplicate incoming rows against the stored keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
)

from cardvigil.functions.times import calendar_day
from cardvigil.operators.bloom import prefilter_by_keys
from cardvigil.operators.frames import union_by_name
from cardvigil.operators.skew import lookup_join


def prefilter_stored_rows(
    stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows matching a non-null incoming key, plus a few false positives.

    Predicate pushdown skips Parquet row groups outside the incoming key range, which is nearly all
    of them when keys increase over time. A single old key defeats that pruning, so a Bloom filter
    is also applied to the scanned rows. ``stored`` is not shuffled.
    """
    *key_range, num_keys = incoming.agg(F.min(key), F.max(key), count(key)).first()
    return prefilter_by_keys(
        stored.where(col(key).between(*key_range)), key, incoming.select(key), num_keys
    )


def find_stored_matches(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the stored rows matching a non-null incoming key, with no false positives."""
    candidates = prefilter_stored_rows(stored, incoming, key)
    return lookup_join(candidates, incoming.select(key).distinct(), [key], "semi")


def select_new_rows(
    incoming: DataFrame, stored: DataFrame, key: str, *, resume_dates: bool = False
) -> DataFrame:
    """Return the incoming rows to append, as if each ``file_date`` were loaded in ascending order.

    A row is new unless its key is already stored or arrives with an earlier file date. Rows with
    the same date are not deduplicated against each other, and a null key is always new. With
    ``resume_dates``, they are not deduplicated against stored rows of that date either, so a date
    can be loaded in several batches. All dates are processed in a single pass over the stored keys.
    """
    incoming_keys = incoming.where(isnotnull(key)).select(key, "file_date")
    min_date = calendar_day(date.min)
    stored_on = coalesce("file_date", min_date) if resume_dates else min_date
    stored_keys = prefilter_stored_rows(stored, incoming_keys, key).select(
        key, stored_on.alias("stored_on")
    )
    date_bounds = (
        union_by_name([incoming_keys, stored_keys])
        .groupBy(key)
        .agg(
            least(F.min("file_date"), F.min("stored_on")).alias("earliest"),
            greatest(F.min("file_date"), F.max("stored_on")).alias("latest"),
        )
    )
    return (
        lookup_join(incoming, date_bounds, [key])
        .where(isnull(key) | expr("file_date = earliest AND file_date = latest"))
        .drop("earliest", "latest")
    )
