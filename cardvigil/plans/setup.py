"""Initialize an empty warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardvigil.model import DIMENSIONS, FACTS, INITIAL_WATERMARK, TERMINALS, TEXT, TIME
from cardvigil.operators.frames import empty_frame
from cardvigil.session import run_concurrently
from cardvigil.sources.bank import BankSource
from cardvigil.storage.control import REPORT_WATERMARK_KEY, WatermarkTable
from cardvigil.storage.tables import Table
from cardvigil.storage.warehouse import Warehouse


def build_empty_history(staging: DataFrame) -> DataFrame:
    """Build an empty history from the staging schema, replacing ``update_dt`` with SCD2 columns."""
    scd2_types = {"effective_from": TIME, "effective_to": TIME, "deleted_flg": TEXT}
    columns = {
        name: lit(None).cast(data_type) for name, data_type in scd2_types.items()
    }
    return staging.drop("update_dt").withColumns(columns).limit(0)


def set_up_warehouse(
    spark: SparkSession, root: str, sources: Sequence[BankSource]
) -> Warehouse:
    """Create any missing tables at ``root``, leaving existing tables and watermarks unchanged.

    Staging tables for bank sources mirror the actual source schemas, and key sets and history
    tables are derived from the staging tables. A source with a missing column is rejected.
    """
    warehouse = Warehouse(spark, root)
    staging_templates = {source.dimension: source.layout() for source in sources}
    staging_templates[TERMINALS] = empty_frame(spark, TERMINALS.staging_schema)

    steps = [
        warehouse.mart.create,
        partial(
            _init_watermarks,
            warehouse.load_marks,
            [dimension.name for dimension in DIMENSIONS],
        ),
        partial(_init_watermarks, warehouse.report_marks, [REPORT_WATERMARK_KEY]),
    ]
    for entity in FACTS:
        steps += [warehouse.staging(entity).create, warehouse.facts(entity).create]
    for dimension, template in staging_templates.items():
        steps += [
            partial(warehouse.staging(dimension).create, template),
            partial(
                warehouse.key_set(dimension).create,
                template.select(template.columns[0]),
            ),
            partial(warehouse.history(dimension).create, build_empty_history(template)),
        ]
    run_concurrently(spark, steps)
    return warehouse


def _init_watermarks(marks: WatermarkTable, table_names: Sequence[str]) -> None:
    if not marks.table.exists():
        marks.advance(dict.fromkeys(table_names, INITIAL_WATERMARK))


def get_core_tables(warehouse: Warehouse) -> list[Table]:
    """Return the tables created by setup. The ledger and quarantine tables are created lazily."""
    return [
        *warehouse.staging_tables(),
        *[warehouse.facts(entity) for entity in FACTS],
        *[warehouse.history(dimension) for dimension in DIMENSIONS],
        warehouse.mart,
        warehouse.load_marks.table,
        warehouse.report_marks.table,
    ]
