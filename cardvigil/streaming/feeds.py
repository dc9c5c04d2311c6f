"""Streaming jobs that watch the landing directory and process feed files as they arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, struct

from cardvigil.functions.versions import is_live
from cardvigil.model import BLACKLIST, CLIENTS, DAY, LONG, TEXT, TIME, build_schema
from cardvigil.operators.frames import union_by_name
from cardvigil.operators.skew import lookup_join
from cardvigil.plans.load import Load, find_loadable_files
from cardvigil.plans.staging import get_workbook_quarantine
from cardvigil.sources.inbox import (
    BLACKLIST_FEED,
    TRANSACTION_FEED,
    FolderInbox,
    TableInbox,
    add_line_numbers,
    list_pending_files,
)
from cardvigil.sources.workbooks import parse_blacklist, get_rejected_rows
from cardvigil.storage.changelog import ChangeLog
from cardvigil.storage.scratch import pin
from cardvigil.storage.warehouse import Warehouse
from cardvigil.streaming.job import StreamJob


def _as_inbox(batch_df: DataFrame, folder: FolderInbox, feed: str) -> TableInbox:
    """Wrap a micro-batch in an inbox so that it gets the same validation as a daily load."""
    files_df = union_by_name([batch_df, folder.archived_names(feed)])
    return TableInbox(lambda: files_df, lambda: files_df)


class TransactionFeed(StreamJob):
    """Loads each transaction file once, and records it in the ledger afterwards.

    The ledger, not the checkpoint, determines which files to load. Replaying a batch is therefore
    idempotent, and the daily load can take over from the stream at any time.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        folder: FolderInbox,
        clock: Callable[[], datetime] = datetime.now,
    ):
        super().__init__(warehouse.spark, warehouse.path("stream_transactions"))
        self.warehouse = warehouse
        self.folder = folder
        self.clock = clock

    def arrivals(self, **options) -> DataFrame:
        return self.folder.stream("text", TRANSACTION_FEED, **options)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        inbox = _as_inbox(add_line_numbers(batch_df), self.folder, TRANSACTION_FEED)
        files = find_loadable_files(self.warehouse, inbox, [TRANSACTION_FEED])
        Load(
            self.warehouse, self.clock(), inbox=inbox, files=files, resume_dates=True
        ).run()


class BlacklistFeed(StreamJob):
    """Emits one row per passport that is in the cumulative files but not the stored blacklist."""

    schema = build_schema(
        passport_num=TEXT, first_file_date=DAY, entry_dt=TIME, live_clients=LONG
    )

    def __init__(self, warehouse: Warehouse, folder: FolderInbox):
        super().__init__(warehouse.spark, warehouse.path("stream_blacklist"))
        self.warehouse = warehouse
        self.folder = folder
        self.new_passports = ChangeLog(
            self.spark, f"{self.root}/new_passports", self.schema
        )

    def arrivals(self, **options) -> DataFrame:
        stream_df = self.folder.stream("binaryFile", BLACKLIST_FEED, **options)
        return stream_df.select("file_name", "content")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df = union_by_name(
            [pin(batch_df, "workbooks"), self.folder.empty_files(BLACKLIST_FEED)]
        )
        inbox = _as_inbox(files_df, self.folder, BLACKLIST_FEED)
        workbooks = inbox.workbooks(list_pending_files(inbox, [BLACKLIST_FEED]))
        parsed_df = pin(parse_blacklist(workbooks), "blacklist-rows")
        get_workbook_quarantine(self.warehouse, BLACKLIST).append_new(
            get_rejected_rows(parsed_df)
        )

        join_keys = ["passport_num"]
        entries = parsed_df.where(
            "reason IS NULL AND passport_num IS NOT NULL"
        ).selectExpr("passport_num", "file_date AS first_file_date", "entry_dt")
        stored_passports = self.warehouse.read(BLACKLIST).select(*join_keys).distinct()
        new_entries = _get_earliest_entries(entries).join(
            stored_passports, join_keys, "anti"
        )
        previous_entries = self.new_passports.read_before(batch_id).join(
            new_entries, join_keys, "semi"
        )
        client_counts = (
            self.warehouse.read(CLIENTS)
            .where(is_live())
            .groupBy(*join_keys)
            .agg(count_distinct("client_id").alias("live_clients"))
        )
        updated_entries = lookup_join(
            _get_earliest_entries(union_by_name([previous_entries, new_entries])),
            client_counts,
            join_keys,
        )
        self.new_passports.revise(
            batch_id, previous_entries, updated_entries.fillna({"live_clients": 0})
        )


def _get_earliest_entries(entries: DataFrame) -> DataFrame:
    earliest_entry = F.min(struct("first_file_date", "entry_dt")).alias("first")
    return (
        entries.groupBy("passport_num")
        .agg(earliest_entry)
        .select("passport_num", "first.*")
    )
