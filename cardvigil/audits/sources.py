"""Schema checks that the bank's source tables still have the columns the warehouse expects."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from cardvigil.model import BANK_DIMENSIONS, INT, LONG, TEXT, Dimension, build_schema
from cardvigil.operators.frames import literal_frame, union_by_name
from cardvigil.plans.staging import stage_changes
from cardvigil.session import run_concurrently
from cardvigil.sources.bank import BankSource, MissingColumnsError
from cardvigil.storage.warehouse import Warehouse

STAGING_CHECK_SCHEMA = build_schema(
    source_name=TEXT,
    column_name=TEXT,
    column_status=TEXT,
    column_no=INT,
    data_type=TEXT,
    filled_rows=LONG,
)


def check_source_staging(
    warehouse: Warehouse, source_factory: Callable[[Dimension], BankSource]
) -> DataFrame:
    """Stage each source table and list its ``staged`` columns with their non-null counts.

    A table that fails schema validation is not staged; its ``missing`` columns are listed instead.
    """
    spark = warehouse.spark

    def stage_and_profile(dimension: Dimension) -> DataFrame:
        try:
            stage_changes(warehouse, source_factory(dimension))
        except MissingColumnsError as error:
            rows = [
                (dimension.name, name, "missing", None, None, None)
                for name in error.columns
            ]
            return literal_frame(spark, rows, STAGING_CHECK_SCHEMA)
        staged = spark.read.parquet(warehouse.staging(dimension).path)
        column_stats = [
            struct(
                *map(lit, (dimension.name, name, "staged", position, data_type)),
                count(name),
            )
            for position, (name, data_type) in enumerate(staged.dtypes, start=1)
        ]
        return staged.agg(inline(array(*column_stats))).toDF(
            *STAGING_CHECK_SCHEMA.names
        )

    return union_by_name(
        run_concurrently(
            spark,
            [partial(stage_and_profile, dimension) for dimension in BANK_DIMENSIONS],
        )
    )
