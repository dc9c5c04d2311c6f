"""Queries that replay stored tables through the streaming jobs and return the final results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardvigil.fraud.context import city_timeline, holder_timeline
from cardvigil.model import ACCOUNTS, TRANSACTIONS
from cardvigil.queries.workspace import with_text_end
from cardvigil.sources.export import Export
from cardvigil.storage.scratch import scratch_path
from cardvigil.streaming import monitors
from cardvigil.streaming.versions import VersionStream


def _run_monitor(
    export: Export, monitor_type: type[monitors.Monitor], *lookups
) -> DataFrame:
    monitor = monitor_type(
        export.spark, scratch_path(export.spark, "monitor"), *lookups
    )
    monitor.drain(export.stream(TRANSACTIONS.table, TRANSACTIONS.schema))
    return monitor.alerts.read()


def stream_different_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transactions whose card was next used in a different city within one hour."""
    export = Export(spark, data_dir)
    return _run_monitor(export, monitors.CityMonitor, city_timeline(export))


def stream_amount_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect successes that follow three rejections with decreasing amounts within 20 minutes."""
    return _run_monitor(Export(spark, data_dir), monitors.GuessingMonitor)


def stream_document_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each client's first use per day of an expired contract, or a blacklisted or
    expired passport.
    """
    export = Export(spark, data_dir)
    return _run_monitor(export, monitors.DocumentMonitor, holder_timeline(export))


def stream_terminal_reject_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect one-hour sliding windows in which a terminal has at least three rejections and a
    rejection rate of at least 50%.
    """
    return _run_monitor(Export(spark, data_dir), monitors.RejectWindowMonitor)


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of at least four transactions on one card, with gaps under 20 minutes."""
    return _run_monitor(Export(spark, data_dir), monitors.BurstMonitor)


def stream_account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream account changes into a copy of the account history and return the new versions."""
    export = Export(spark, data_dir)
    job = VersionStream(
        spark, scratch_path(spark, "versions"), ACCOUNTS, export.read(ACCOUNTS)
    )
    job.drain(export.change_stream(ACCOUNTS))
    return with_text_end(job.new_versions().drop("deleted_flg"))
