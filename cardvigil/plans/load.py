"""Incrementally load feed files and bank tables into fact and history tables.

A load stages its batch, writes the tables, advances the watermarks and finally records its files in
the ledger. It stops at the first error. Each step is idempotent, so a load that fails at any point
can be recovered by rerunning it.

An invalid workbook is rejected and not recorded as loaded. It does not block other dates, and is
retried once it is replaced or a file is added or removed for its date.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col

from cardvigil.functions.times import calendar_day, moment, start_of_day
from cardvigil.model import (
    BLACKLIST,
    TERMINALS,
    TEXT,
    TRANSACTIONS,
    Dimension,
    Entity,
    build_schema,
)
from cardvigil.operators import history as versioning
from cardvigil.operators.facts import select_new_rows
from cardvigil.operators.frames import collect_distinct_days, union_by_name
from cardvigil.plans import staging
from cardvigil.session import run_concurrently
from cardvigil.sources import workbooks
from cardvigil.sources.bank import BankSource
from cardvigil.sources.inbox import (
    BLACKLIST_FEED,
    FEEDS,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    Inbox,
    archived_dates,
    get_oldest_files,
    list_pending_files,
)
from cardvigil.storage.scratch import pin, temporary_pins
from cardvigil.storage.tables import BatchTable
from cardvigil.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_TIME = time(10)
FACT_FEEDS = {TRANSACTION_FEED: TRANSACTIONS, BLACKLIST_FEED: BLACKLIST}
FEED_ENTITIES = FACT_FEEDS | {TERMINAL_FEED: TERMINALS}


def scheduled_run_time(file_date: date) -> datetime:
    """Return the scheduled load time for a file date, which is the following morning."""
    return datetime.combine(file_date + timedelta(days=1), LOAD_TIME)


def find_loadable_files(
    warehouse: Warehouse,
    inbox: Inbox,
    feeds: Sequence[str] = FEEDS,
    until: date = date.max,
) -> DataFrame:
    """Return pending files dated up to ``until``, skipping deliveries unchanged since rejection."""
    files = list_pending_files(inbox, feeds, warehouse.ledger.table.read())
    files = files.where(col("file_date") <= calendar_day(until))
    if set(feeds) == {TRANSACTION_FEED} or not warehouse.ledger.refused.exists():
        return files
    join_keys = ["feed", "file_date"]
    rejected = warehouse.ledger.refused.read()
    attempted = files.join(rejected, join_keys, "semi")
    unchanged = _with_digests(inbox, attempted).join(
        rejected, [*join_keys, "digest"], "semi"
    )
    return pin(files.join(unchanged, join_keys, "anti"), "waiting-files")


def _with_digests(inbox: Inbox, files: DataFrame) -> DataFrame:
    """Add a ``digest`` column that hashes all workbook names and contents per feed and date."""
    file_hashes = inbox.workbooks(files).select(
        "file_name", workbooks.fingerprint().alias("own")
    )
    digest = bit_xor("own").over(Window.partitionBy("feed", "file_date"))
    return files.join(file_hashes, "file_name").withColumn("digest", digest).drop("own")


def get_change_quarantine(warehouse: Warehouse, dimension: Dimension) -> BatchTable:
    schema = build_schema(dimension.staging_schema, reason=TEXT)
    return warehouse.quarantine(f"{dimension.name}_changes", schema)


def append_facts(
    warehouse: Warehouse, entity: Entity, load_no: int, resume_dates: bool
) -> None:
    """Append staged rows with new keys. Reusing a load number overwrites its previous attempt."""
    facts = warehouse.facts(entity)
    staged = warehouse.staging(entity).read()
    existing = facts.read_before(load_no)
    facts.write(
        load_no,
        select_new_rows(staged, existing, entity.key, resume_dates=resume_dates),
    )


def merge_history(
    warehouse: Warehouse,
    dimension: Dimension,
    run_time: datetime,
    apply_deletes: bool = True,
) -> None:
    """Merge staged changes and deletes into the SCD2 history, rewriting it only if it changes."""
    table = warehouse.history(dimension)
    history = table.read()
    batch = warehouse.staging(dimension).read()
    keys = warehouse.key_set(dimension).read() if apply_deletes else None
    changes = pin(
        versioning.classify_changes(dimension, history, batch, keys, run_time),
        "changes",
    )

    def rewrite_if_changed() -> None:
        if not versioning.get_next_version_starts(dimension, changes).isEmpty():
            table.replace(versioning.apply_changes(dimension, history, changes))

    rejected = versioning.find_rejected_changes(dimension, batch, changes)
    quarantine_rejected = partial(
        get_change_quarantine(warehouse, dimension).append_new, rejected
    )
    run_concurrently(warehouse.spark, [rewrite_if_changed, quarantine_rejected])


class Load:
    """A single load of pending ``files`` and bank ``sources``, which are processed concurrently.

    The files may span several dates, but terminal snapshots must be loaded one at a time.
    ``resume_dates`` treats files as the remainder of a partially loaded date. Any of ``feeds``
    with no files has its staging tables truncated.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_time: datetime,
        *,
        inbox: Inbox | None = None,
        files: DataFrame | None = None,
        sources: Sequence[BankSource] = (),
        feeds: Sequence[str] = (),
        resume_dates: bool = False,
    ):
        self.warehouse = warehouse
        self.run_time = run_time
        self.inbox = inbox
        self.files = files
        self.sources = sources
        self.feeds = feeds
        self.resume_dates = resume_dates
        self._load_numbers: dict[str, int] = {}
        # Populated during staging: pending writes, new watermarks, and rejected files.
        self._writes: list[Callable[[], None]] = []
        self._reached: dict[str, datetime | None] = {}
        self._refused: list[DataFrame] = []

    def run(self) -> None:
        with temporary_pins(self.warehouse.spark):
            self.stage()
            self.write_tables()
            self.commit()

    def stage(self) -> None:
        """Populate the staging and quarantine tables without modifying fact or history tables."""
        steps = [partial(self._stage_source, source) for source in self.sources]
        if self.files is not None:
            steps.append(self._stage_files)
        run_concurrently(self.warehouse.spark, steps)

    def write_tables(self) -> None:
        """Append the staged facts and merge the staged dimensions."""
        run_concurrently(self.warehouse.spark, self._writes)

    def commit(self) -> None:
        """Advance the watermarks, then record the files in the ledger as the final step."""
        self.warehouse.load_marks.advance(self._reached)
        if self._load_numbers:
            self.warehouse.ledger.record(
                self._accepted_files(), self._load_numbers, self.run_time
            )
        log.info("Load of %s committed.", self.run_time)

    def _accepted_files(self) -> DataFrame:
        """Record the digests of the rejected files and return the accepted files."""
        if not self._refused:
            return self.files
        names = union_by_name(self._refused)
        rejected = _with_digests(
            self.inbox, self.files.join(names, "file_name", "semi")
        )
        self.warehouse.ledger.refused.append(
            rejected.withColumn("tried_dt", moment(self.run_time))
        )
        return self.files.join(names, "file_name", "anti")

    def _stage_source(self, source: BankSource) -> None:
        changes = staging.stage_source(self.warehouse, source)
        self._reached[source.dimension.name] = changes.agg(F.max("update_dt")).first()[
            0
        ]
        self._writes.append(
            partial(merge_history, self.warehouse, source.dimension, self.run_time)
        )

    def _stage_files(self) -> None:
        deliveries = self.files.groupBy("feed", "file_date").count().collect()
        for feed, file_date, count in sorted(deliveries):
            log.info("Loading %s of %s from %d file(s).", feed, file_date, count)
        feeds = [delivery.feed for delivery in deliveries]
        if feeds.count(TERMINAL_FEED) > 1:
            raise ValueError("A load takes at most one terminal snapshot.")
        self._load_numbers = self.warehouse.ledger.next_load_numbers(feeds)
        steps = [partial(self._stage_feed, feed) for feed in self._load_numbers]
        entities_to_clear = [
            FEED_ENTITIES[feed] for feed in self.feeds if feed not in feeds
        ]
        steps += [
            partial(staging.clear, self.warehouse, entity)
            for entity in entities_to_clear
        ]
        run_concurrently(self.warehouse.spark, steps)

    def _stage_feed(self, feed: str) -> None:
        files = self.files.where(col("feed") == feed)
        load_no = self._load_numbers[feed]
        if feed == TERMINAL_FEED:
            self._stage_snapshot(files, load_no)
            return
        if feed == TRANSACTION_FEED:
            staging.stage_transactions(self.warehouse, self.inbox.lines(files))
        else:
            rejected = staging.stage_blacklist(
                self.warehouse, self.inbox.workbooks(files)
            ).refused
            if not rejected.isEmpty():
                self._refused.append(rejected)
        self._writes.append(
            partial(
                append_facts,
                self.warehouse,
                FACT_FEEDS[feed],
                load_no,
                self.resume_dates,
            )
        )

    def _stage_snapshot(self, files: DataFrame, load_no: int) -> None:
        """Stage a terminal snapshot. A partially archived date is merged without deletes."""
        steps = [
            partial(
                staging.stage_terminals, self.warehouse, self.inbox.workbooks(files)
            ),
            partial(archived_dates, self.inbox, TERMINAL_FEED),
            partial(staging.keep_start, self.warehouse),
        ]
        staged, archived, _ = run_concurrently(self.warehouse.spark, steps)
        if not staged.whole_dates:
            log.warning(
                "The terminal snapshot is incomplete or late; terminals stay as they are."
            )
            self._refused.append(staged.refused)
            return
        (snapshot_date,) = staged.whole_dates
        apply_deletes = snapshot_date not in archived
        deletes_at = self.run_time if apply_deletes else None
        self._reached[TERMINALS.name] = start_of_day(snapshot_date)
        self._writes += [
            partial(
                staging.keep_snapshot, self.warehouse, load_no, staged.rows, deletes_at
            ),
            partial(
                merge_history, self.warehouse, TERMINALS, self.run_time, apply_deletes
            ),
        ]


def plan_next_daily_load(
    warehouse: Warehouse,
    inbox: Inbox,
    sources: Sequence[BankSource],
    run_time: datetime,
    until: date | None = None,
) -> Load:
    """Plan a load of each feed's oldest pending date and the changes in the bank tables.

    Later files stay pending, as do any dated after ``until``, which defaults to the run date.
    """
    pending = find_loadable_files(warehouse, inbox, until=until or run_time.date())
    files = pin(get_oldest_files(pending), "next-files")
    return Load(
        warehouse, run_time, inbox=inbox, files=files, sources=sources, feeds=FEEDS
    )


def run_daily_load(
    warehouse: Warehouse,
    inbox: Inbox,
    sources: Sequence[BankSource],
    run_time: datetime,
    until: date | None = None,
) -> None:
    """Run the next daily load."""
    with temporary_pins(warehouse.spark):
        plan_next_daily_load(warehouse, inbox, sources, run_time, until).run()


def load_fact_feed(
    warehouse: Warehouse,
    inbox: Inbox,
    feed: str,
    run_time: datetime,
    until: date = date.max,
) -> None:
    """Load all pending dates of the transaction or blacklist feed in one pass."""
    files = find_loadable_files(warehouse, inbox, [feed], until)
    Load(warehouse, run_time, inbox=inbox, files=files).run()


def plan_loads_by_date(
    warehouse: Warehouse,
    inbox: Inbox,
    feeds: Sequence[str] = FEEDS,
    sources: Sequence[BankSource] = (),
    run_time: datetime | None = None,
) -> list[Load]:
    """Plan one load per pending file date, oldest first. Future-dated files stay pending.

    Each load uses ``run_time`` if given, otherwise the scheduled run time for its date.
    """
    pending = find_loadable_files(
        warehouse, inbox, feeds, (run_time or datetime.now()).date()
    )
    return [
        Load(
            warehouse,
            run_time or scheduled_run_time(day),
            inbox=inbox,
            files=pending.where(col("file_date") == calendar_day(day)),
            sources=sources,
            feeds=feeds,
        )
        for day in collect_distinct_days(pending, "file_date")
    ]


def load_snapshots(
    warehouse: Warehouse, inbox: Inbox, run_time: datetime | None = None
) -> None:
    """Apply the pending terminal snapshots in date order."""
    for load in plan_loads_by_date(
        warehouse, inbox, [TERMINAL_FEED], run_time=run_time
    ):
        load.run()
