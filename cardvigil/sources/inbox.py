"""The landing zone for feed files, and discovery of pending files.

A file is assigned to a feed by its name prefix, and its date is parsed from the first digits in
its name. File listings are kept as DataFrames because the number of senders can be very large.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from cardvigil.functions.measures import any_of, null_as_false
from cardvigil.functions.parsing import parse_file_date
from cardvigil.operators.frames import collect_distinct_days, union_by_name
from cardvigil.operators.skew import lookup_join
from cardvigil.storage import files as file_system
from cardvigil.storage.scratch import pin

# Each feed's name is also its file name prefix.
TRANSACTION_FEED = "transactions"
TERMINAL_FEED = "terminals"
BLACKLIST_FEED = "passport_blacklist"
FEEDS = (TRANSACTION_FEED, TERMINAL_FEED, BLACKLIST_FEED)

# A copy at archive/NAME.backup marks NAME as loaded.
ARCHIVE_FOLDER = "archive"
ARCHIVED_NAME_PATTERN = rf"(?s)\A{ARCHIVE_FOLDER}/(.*)\.backup\z"

# Split lines on LF only. By default Spark would also split on a bare CR.
LINE_END = "\n"

# A file stream runs one listing task per file in a micro-batch unless this setting caps them.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

STREAM_SCHEMAS = {
    "text": "value string",
    "binaryFile": "path string, modificationTime timestamp, length long, content binary",
}


class Inbox(Protocol):
    def names(self, feed: str) -> DataFrame:
        """Return every ``file_name`` in the feed's landing location, including the archive."""

    def archived_names(self, feed: str) -> DataFrame:
        """Return only the archived file names from ``names``."""

    def lines(self, files: DataFrame) -> DataFrame:
        """Read the given text files as ``file_name``, ``line_no``, ``line`` and ``file_date``."""

    def workbooks(self, files: DataFrame) -> DataFrame:
        """Read the given workbooks as ``file_name``, ``content`` and ``file_date``."""


@dataclass(frozen=True)
class TableInbox:
    """An inbox backed by two landing tables, each read on demand."""

    line_table: Callable[[], DataFrame]
    workbook_table: Callable[[], DataFrame]

    def names(self, feed: str) -> DataFrame:
        read_table = (
            self.line_table if feed == TRANSACTION_FEED else self.workbook_table
        )
        return read_table().select("file_name")

    def archived_names(self, feed: str) -> DataFrame:
        return self.names(feed).where(col("file_name").startswith(f"{ARCHIVE_FOLDER}/"))

    def lines(self, files: DataFrame) -> DataFrame:
        return _filter_by_files(self.line_table(), files)

    def workbooks(self, files: DataFrame) -> DataFrame:
        return _filter_by_files(self.workbook_table(), files)


@dataclass(frozen=True)
class FolderInbox:
    """An inbox backed by a directory of CSV and XLSX files, which are never moved or modified."""

    spark: SparkSession
    folder: str

    def names(self, feed: str) -> DataFrame:
        return union_by_name([self._listing(feed), self.archived_names(feed)])

    def archived_names(self, feed: str) -> DataFrame:
        archive = FolderInbox(self.spark, f"{self.folder}/{ARCHIVE_FOLDER}")
        name = concat(lit(f"{ARCHIVE_FOLDER}/"), "file_name")
        return archive._listing(feed).select(name.alias("file_name"))

    def empty_files(self, feed: str) -> DataFrame:
        """Return the names of zero-byte files, which Spark's batch and streaming reads skip."""
        scanned_df = self._scan("binaryFile", feed).select("file_name")
        return self._listing(feed).join(scanned_df, "file_name", "anti")

    def lines(self, files: DataFrame) -> DataFrame:
        text_df = self._scan("text", TRANSACTION_FEED).where(
            _file_date_predicate(files)
        )
        return _filter_by_files(add_line_numbers(text_df), files)

    def workbooks(self, files: DataFrame) -> DataFrame:
        df = self._scan("binaryFile", f"{{{TERMINAL_FEED},{BLACKLIST_FEED}}}")
        df = coalesce_small_files(
            df.where(_file_date_predicate(files)).select("file_name", "content")
        )
        return files.select("file_name", "file_date").join(df, "file_name", "left")

    def stream(self, file_format: str, feed: str, **options) -> DataFrame:
        """Stream a feed's incoming files in ``text`` or ``binaryFile`` format."""
        if self.spark.conf.get(LISTING_TASKS_SETTING, None) is None:
            self.spark.conf.set(
                LISTING_TASKS_SETTING, self.spark.sparkContext.defaultParallelism
            )
        reader = self.spark.readStream.options(
            pathGlobFilter=f"{feed}*", lineSep=LINE_END
        )
        stream_df = reader.load(
            self.folder, file_format, STREAM_SCHEMAS[file_format], **options
        )
        return with_file_metadata(stream_df)

    def _listing(self, prefix: str) -> DataFrame:
        paths = []
        if file_system.exists(self.spark, self.folder):
            paths = self._scan("binaryFile", prefix).inputFiles()
        names = pa.array(
            [unquote(path.rpartition("/")[2]) for path in paths], pa.string()
        )
        return self.spark.createDataFrame(pa.table({"file_name": names}))

    def _scan(self, file_format: str, prefix: str) -> DataFrame:
        reader = self.spark.read.options(pathGlobFilter=f"{prefix}*", lineSep=LINE_END)
        return with_file_metadata(reader.load(self.folder, file_format))


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce to one partition per core, as Spark would create one per 32 files, however small."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``split_start``, the input split's byte offset, to a file scan."""
    # Spark reports file names URI-encoded.
    name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return df.withColumns(
        {"file_name": name, "split_start": col("_metadata.file_block_start")}
    )


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number each file's lines from 1, even when the file is split across tasks.

    A line's number is its position in its input split plus the line counts of the file's earlier
    splits. A CR is treated as part of the line ending only when it directly precedes the LF.
    """
    row_id = monotonically_increasing_id().alias("serial")
    lines_df = pin(text_df.select("file_name", "split_start", row_id, "value"), "lines")
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    splits_df = (
        lines_df.groupBy("file_name", "split_start")
        .agg(count("*").alias("length"), F.max("serial").alias("last_serial"))
        .withColumn("last_line_no", F.sum("length").over(cumulative_window))
    )
    return lines_df.join(splits_df, ["file_name", "split_start"]).select(
        "file_name",
        expr("last_line_no - (last_serial - serial) AS line_no"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )


def _filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    return lookup_join(
        df, files.select("file_name", "file_date"), ["file_name"], "inner"
    )


def _file_date_predicate(files: DataFrame) -> Column:
    """Build a file name filter that lets Spark prune files of other dates without opening them."""
    days = collect_distinct_days(files, "file_date")
    date_strings = [f"{day.day:02}{day.month:02}{day.year:04}" for day in days]
    return any_of([lit(False), *map(col("file_name").contains, date_strings)])


def build_manifest(
    inbox: Inbox, feeds: Sequence[str] = FEEDS, ledger_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per delivered feed file, with its ``feed``, ``file_date`` and ``file_status``.

    The status is ``undated`` if the name has no valid date, ``loaded`` if the file is in the
    archive or the ledger, and ``pending`` otherwise.
    """
    name = col("file_name")
    listing_dfs = [
        inbox.names(feed)
        .distinct()
        .select(
            regexp_replace(name, ARCHIVED_NAME_PATTERN, "$1").alias("file_name"),
            lit(feed).alias("feed"),
            name.rlike(ARCHIVED_NAME_PATTERN).alias("loaded"),
        )
        .where(name.startswith(feed))
        for feed in feeds
    ]
    if ledger_df is not None:
        listing_dfs.append(
            ledger_df.select("file_name", "feed", lit(True).alias("loaded"))
        )
    status = (
        when(isnull("file_date"), "undated")
        .when(col("loaded"), "loaded")
        .otherwise("pending")
    )
    return (
        union_by_name(listing_dfs)
        .groupBy("file_name", "feed")
        .agg(
            bool_or("loaded").alias("loaded"),
            bool_or(~col("loaded")).alias("delivered"),
        )
        .where("delivered")
        .withColumn("file_date", parse_file_date(name))
        .select("file_name", "feed", "file_date", status.alias("file_status"))
    )


def list_pending_files(
    inbox: Inbox, feeds: Sequence[str] = FEEDS, ledger_df: DataFrame | None = None
) -> DataFrame:
    """Return a snapshot of the pending files. Files that arrive later are left for the next run."""
    pending_df = (
        build_manifest(inbox, feeds, ledger_df)
        .where("file_status = 'pending'")
        .drop("file_status")
    )
    return pin(pending_df, "pending-files")


def archived_dates(inbox: Inbox, feed: str) -> list[date]:
    """Return the distinct dates of the feed's archived files."""
    name = regexp_extract("file_name", ARCHIVED_NAME_PATTERN, 1)
    archived_df = inbox.archived_names(feed).where(name.startswith(feed))
    return collect_distinct_days(archived_df, parse_file_date(name))


def flag_next_files(files: DataFrame, is_pending: Column) -> DataFrame:
    """Add an ``is_next`` flag for pending files that have their feed's oldest pending date."""
    oldest_df = (
        files.where(is_pending).groupBy("feed").agg(F.min("file_date").alias("oldest"))
    )
    is_next = is_pending & null_as_false(col("file_date") == col("oldest"))
    return (
        lookup_join(files, oldest_df, ["feed"])
        .withColumn("is_next", is_next)
        .drop("oldest")
    )


def get_oldest_files(pending_df: DataFrame) -> DataFrame:
    """Return each feed's oldest files by date, since DDMMYYYY names don't sort chronologically."""
    return flag_next_files(pending_df, lit(True)).where("is_next").drop("is_next")
