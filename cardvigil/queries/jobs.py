"""End-to-end runs of the scheduled jobs, including failure recovery scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from cardvigil.audits import loads
from cardvigil.functions.times import moment
from cardvigil.operators.frames import collect_distinct_days
from cardvigil.plans import report
from cardvigil.plans.cycle import catch_up
from cardvigil.plans.load import (
    load_fact_feed,
    plan_next_daily_load,
    run_daily_load,
    scheduled_run_time,
    find_loadable_files,
)
from cardvigil.plans.setup import get_core_tables, set_up_warehouse
from cardvigil.queries.workspace import (
    LAST_LOAD_TIME,
    NEXT_LOAD_TIME,
    REPORT_TIME,
    warehouse_copy,
)
from cardvigil.sources.export import Export
from cardvigil.sources.inbox import TRANSACTION_FEED
from cardvigil.storage.control import REPORT_WATERMARK_KEY
from cardvigil.storage.scratch import scratch_path
from cardvigil.storage.warehouse import Warehouse


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty warehouse and list the columns and row counts of its tables."""
    sources = Export(spark, data_dir).sources()
    warehouse = set_up_warehouse(spark, scratch_path(spark, "warehouse"), sources)
    return loads.list_table_columns(get_core_tables(warehouse))


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first daily load into an empty warehouse and return table statistics."""
    export = Export(spark, data_dir)
    warehouse = set_up_warehouse(
        spark, scratch_path(spark, "warehouse"), export.sources()
    )
    run_daily_load(warehouse, export.inbox(), export.sources(), NEXT_LOAD_TIME)
    return loads.compute_table_stats(warehouse)


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next daily load and return every row it inserted or updated."""
    export = Export(spark, data_dir)
    warehouse = warehouse_copy(export)
    state_before = warehouse.state()
    run_daily_load(warehouse, export.inbox(), export.sources(), NEXT_LOAD_TIME)
    return loads.get_changes_since(warehouse, state_before)


def staging_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one load per pending date, then one with no files, and return each run's staging counts."""
    export = Export(spark, data_dir)
    warehouse = warehouse_copy(export)
    inbox = export.inbox()
    sources = export.sources()
    run_time = LAST_LOAD_TIME
    for day in collect_distinct_days(
        find_loadable_files(warehouse, inbox), "file_date"
    ):
        run_time = scheduled_run_time(day)
        run_daily_load(warehouse, inbox, sources, run_time, until=day)
        loads.log_staging_counts(warehouse, day)
    run_daily_load(warehouse, inbox, sources, scheduled_run_time(run_time.date()))
    loads.log_staging_counts(warehouse, None)
    return loads.get_staging_log(warehouse).read()


def daily_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load failing just before commit, rerun it and summarize the tables."""
    export = Export(spark, data_dir)
    failed_load = plan_next_daily_load(
        warehouse_copy(export), export.inbox(), export.sources(), NEXT_LOAD_TIME
    )
    failed_load.stage()
    failed_load.write_tables()

    warehouse = Warehouse(spark, failed_load.warehouse.root)
    run_daily_load(warehouse, export.inbox(), export.sources(), NEXT_LOAD_TIME)
    return loads.summarize_table_states(warehouse)


def daily_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report for the latest loaded day and return the events appended to the mart."""
    warehouse = warehouse_copy(Export(spark, data_dir))
    report.run_daily_report(warehouse, REPORT_TIME)
    return warehouse.mart.read()


def fraud_report_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a report failing before its watermark advances, rerun it twice and summarize the mart."""
    interrupted_warehouse = warehouse_copy(Export(spark, data_dir))
    report.append_new_events(interrupted_warehouse, REPORT_TIME)

    warehouse = Warehouse(spark, interrupted_warehouse.root)
    report.run_daily_report(warehouse, REPORT_TIME)
    report.run_daily_report(warehouse, REPORT_TIME)
    return (
        warehouse.mart.read()
        .groupBy("event_type")
        .agg(
            count("*").alias("events"),
            count_distinct("passport_num").alias("passports"),
            F.min("event_dt").alias("first_event_dt"),
            F.max("event_dt").alias("last_event_dt"),
            moment(warehouse.report_marks.get(REPORT_WATERMARK_KEY)).alias("mark"),
        )
    )


def daily_cycle_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and report for each pending day in order and return the mart."""
    export = Export(spark, data_dir)
    warehouse = warehouse_copy(export)
    catch_up(warehouse, export.inbox(), export.sources())
    return warehouse.mart.read()


def fraud_report_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart for every loaded day and return it."""
    warehouse = warehouse_copy(Export(spark, data_dir))
    report.rebuild_mart(warehouse, REPORT_TIME)
    return warehouse.rebuilt_mart.read()


def late_row_report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending transactions and list how late-arriving rows change previously reported days."""
    export = Export(spark, data_dir)
    warehouse = warehouse_copy(export)
    report.rebuild_mart(warehouse, REPORT_TIME)
    load_fact_feed(warehouse, export.inbox(), TRANSACTION_FEED, NEXT_LOAD_TIME)
    affected_days = report.find_days_with_late_rows(
        warehouse, first_load=1, reported=export.latest_day()
    )
    return report.correct_mart(warehouse, affected_days, REPORT_TIME)


def fraud_case_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the investigators' fraud case table for all days and return it."""
    return report.write_case_table(warehouse_copy(Export(spark, data_dir)))
