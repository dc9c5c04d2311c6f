"""Load audit metrics, computed from the persisted warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)

from cardvigil.functions.measures import total
from cardvigil.functions.times import calendar_day, day_of, moment
from cardvigil.functions.versions import is_live, is_open, not_deleted
from cardvigil.model import (
    BLACKLIST,
    DAY,
    DIMENSIONS,
    FACTS,
    INT,
    LONG,
    TEXT,
    TRANSACTIONS,
    Dimension,
    Entity,
    build_schema,
)
from cardvigil.operators.frames import union_by_name
from cardvigil.session import run_concurrently
from cardvigil.sources.export import DataStore
from cardvigil.storage.tables import BatchTable, Table
from cardvigil.storage.warehouse import Warehouse

FACT_TIME_COLUMNS = {TRANSACTIONS: "trans_date", BLACKLIST: "entry_dt"}
STAGING_LOG_SCHEMA = build_schema(
    run_no=INT, table_name=TEXT, file_date=DAY, row_count=LONG, key_count=LONG
)


def _with_target_table(entity: Entity, df: DataFrame) -> DataFrame:
    return df.select(lit(entity.table).alias("target_table"), "*")


def list_table_columns(tables: Sequence[Table]) -> DataFrame:
    """List the columns in each table's stored schema, along with the table's row count."""

    def describe_table(table: Table) -> DataFrame:
        columns = [
            f"'{field.name}', {position}, '{field.dataType.simpleString()}'"
            for position, field in enumerate(table.stored_schema(), start=1)
        ]
        count_df = table.read().agg(count("*").alias("row_count"))
        return count_df.selectExpr(
            f"'{table.name}' AS table_name",
            f"stack({len(columns)}, {', '.join(columns)}) AS (column_name, column_no, data_type)",
            "row_count",
        )

    return union_by_name(
        run_concurrently(
            tables[0].spark, [partial(describe_table, table) for table in tables]
        )
    )


def compute_table_stats(store: DataStore) -> DataFrame:
    """Compute the row count, distinct key count and time range of each fact and history table."""

    def compute_stats(entity: Entity) -> DataFrame:
        time_column = FACT_TIME_COLUMNS.get(entity, "effective_from")
        return store.read(entity).agg(
            count("*").alias("row_count"),
            count_distinct(entity.key).alias("key_count"),
            F.min(time_column).alias("first_dt"),
            F.max(time_column).alias("last_dt"),
        )

    return union_by_name(
        _with_target_table(entity, compute_stats(entity))
        for entity in (*FACTS, *DIMENSIONS)
    )


def summarize_table_states(warehouse: Warehouse) -> DataFrame:
    """Return row counts per table, plus each history's live count, open tombstone count and watermark."""
    row_count = count("*").alias("row_count")
    watermarks = warehouse.load_marks.read(dimension.name for dimension in DIMENSIONS)
    summaries = {entity: warehouse.read(entity).agg(row_count) for entity in FACTS}
    for dimension in DIMENSIONS:
        summaries[dimension] = warehouse.read(dimension).agg(
            row_count,
            count_if(is_live()).alias("live_rows"),
            count_if(is_open() & ~is_live()).alias("open_tombstones"),
            moment(watermarks[dimension.name]).alias("mark"),
        )
    return union_by_name(
        _with_target_table(entity, summary) for entity, summary in summaries.items()
    )


def get_changes_since(
    warehouse: Warehouse,
    state: Mapping[str, int],
    entities: Sequence[Entity] = (*FACTS, *DIMENSIONS),
) -> DataFrame:
    """List rows ``appended``, ``opened``, ``closed`` or ``deleted`` since the given ``Warehouse.state``."""

    def get_changes(entity: Entity) -> DataFrame:
        if isinstance(entity, Dimension):
            table = warehouse.history(entity)
            return _diff_versions(
                entity, table.read_at(state[entity.table]), table.read()
            )
        appended = warehouse.facts(entity).read_from(state[entity.table] + 1)
        return appended.select(entity.key, lit("appended"), FACT_TIME_COLUMNS[entity])

    columns = ["row_key", "action", "action_dt"]
    return union_by_name(
        _with_target_table(entity, get_changes(entity).toDF(*columns))
        for entity in entities
    )


def _diff_versions(
    dimension: Dimension, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Diff two history snapshots, assuming that loads only insert versions and close open ones.

    A new version is reported as new even if it has since been closed.
    """
    sign, was_open = col("sign"), col("was_open")
    changed_versions = (
        union_by_name(
            [before.withColumn("sign", lit(-1)), after.withColumn("sign", lit(1))]
        )
        .groupBy(*dimension.history_schema.names)
        .agg(F.sum(sign).alias("sign"))
        .where(sign != 0)
    )
    version_window = Window.partitionBy(
        *dimension.columns, "effective_from", "deleted_flg"
    )
    added = changed_versions.withColumn(
        "was_open", F.min(sign).over(version_window) < 0
    ).where(sign > 0)
    return added.withColumn("repeat", explode(sequence(lit(1), sign))).select(
        dimension.key,
        when(was_open, "closed").when(not_deleted(), "opened").otherwise("deleted"),
        when(was_open, col("effective_to")).otherwise(col("effective_from")),
    )


def get_staging_log(warehouse: Warehouse) -> BatchTable:
    return BatchTable(
        warehouse.spark, warehouse.path("staging_log"), STAGING_LOG_SCHEMA
    )


def log_staging_counts(warehouse: Warehouse, file_date: date | None) -> None:
    """Append each staging table's current row and distinct key counts to the staging log as a new run."""
    staging_log = get_staging_log(warehouse)
    counts = union_by_name(
        table.read().agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(table.schema.names[0]).alias("key_count"),
        )
        for table in warehouse.staging_tables()
    )
    run_columns = {
        "run_no": lit(staging_log.last_number() + 1),
        "file_date": calendar_day(file_date),
    }
    staging_log.append(counts.withColumns(run_columns).repartition(1))


def compute_daily_growth(warehouse: Warehouse) -> DataFrame:
    """Count rows per transaction day, with the count and total amount of those loaded from feed files."""
    is_from_feed = isnotnull("file_date")
    return (
        warehouse.facts(TRANSACTIONS)
        .read()
        .groupBy(day_of("trans_date").alias("trans_day"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_from_feed).alias("rows_added"),
            total(when(is_from_feed, col("amt"))).alias("amt_added"),
        )
    )
