"""Alerts on a stream of transactions that may arrive out of order.

A late row can raise or retract an alert. Each monitor's ``alerts`` always match the result of a
batch job over all rows received so far, regardless of micro-batch boundaries.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.types import StructType

from cardvigil.analytics import activity
from cardvigil.fraud import cities, guessing
from cardvigil.fraud.context import find_document_violations
from cardvigil.functions.times import HOUR, day_of, floor_time, plus_seconds
from cardvigil.model import (
    AMOUNT,
    DAY,
    LONG,
    TEXT,
    TIME,
    TOTAL,
    TRANSACTIONS,
    build_schema,
)
from cardvigil.operators.frames import collect_distinct_days, union_by_name
from cardvigil.operators.periods import ValidityPeriods
from cardvigil.operators.skew import find_hot_groups, lookup_join
from cardvigil.storage.changelog import ChangeLog
from cardvigil.storage.scratch import pin
from cardvigil.storage.tables import BatchTable
from cardvigil.streaming.job import StreamJob


class Monitor(StreamJob):
    """A job that incrementally maintains an alerts table from a stream of transactions."""

    alerts: ChangeLog


class BoundedWindowMonitor(Monitor):
    """Base class for alerts that depend only on one key's rows up to an hour before or after.

    Each batch is reduced to state rows (``evidence``), partitioned by day. Alerts are recomputed
    only for the hours in which a key received new rows and the adjacent hours.
    """

    key: str
    evidence_schema: StructType
    alert_schema: StructType
    evidence_time = "trans_date"
    alert_time = "trans_date"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.alerts = ChangeLog(
            spark, f"{root}/alerts", self.alert_schema, self.alert_time
        )
        self.evidence = BatchTable(
            spark, f"{root}/evidence", self.evidence_schema, self.evidence_time
        )

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the state rows to persist."""

    @abstractmethod
    def judge(self, state_df: DataFrame) -> DataFrame:
        """Compute alerts from the given state rows."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.evidence.write(batch_id, self.summarise(batch_df))
        self.evidence.fold_before(batch_id)
        new_state_df = self.evidence.read_from(batch_id)
        if not self.evidence.has_batch_before(batch_id):
            self.alerts.revise(
                batch_id, self.alerts.read_before(batch_id), self.judge(new_state_df)
            )
            return

        hours = self._hours_around(new_state_df)
        days = collect_distinct_days(hours, "hour")

        def filter_nearby_hours(
            df: DataFrame, time_col: str, max_distance: int
        ) -> DataFrame:
            nearby_hours = hours.where(col("distance") <= max_distance)
            with_hour = df.withColumn("hour", floor_time(time_col, HOUR))
            return lookup_join(
                with_hour, nearby_hours, [self.key, "hour"], "semi"
            ).drop("hour")

        context_df = pin(
            filter_nearby_hours(self.evidence.read(days), self.evidence_time, 2),
            "context",
        )
        previous_alerts = filter_nearby_hours(
            self.alerts.read_before(batch_id, days), self.alert_time, 1
        )
        self.alerts.revise(
            batch_id,
            previous_alerts,
            filter_nearby_hours(self.judge(context_df), self.alert_time, 1),
        )

    def _hours_around(self, new_state_df: DataFrame) -> DataFrame:
        """Return each key's hourly buckets within two hours of new rows, with their ``distance``."""
        hours = (
            new_state_df.select(
                self.key, floor_time(self.evidence_time, HOUR).alias("touched")
            )
            .distinct()
            .withColumn("step", explode(sequence(lit(-2), lit(2))))
            .groupBy(
                self.key, plus_seconds("touched", col("step") * HOUR).alias("hour")
            )
            .agg(F.min(F.abs("step")).alias("distance"))
        )
        return pin(hours, "touched-hours")


class CityMonitor(BoundedWindowMonitor):
    """Alerts when a card is next used in a different city within an hour."""

    key = "card_num"
    evidence_schema = build_schema(card_num=TEXT, trans_date=TIME, terminal_city=TEXT)
    alert_schema = build_schema(evidence_schema, next_dt=TIME, next_city=TEXT)

    def __init__(
        self, spark: SparkSession, root: str, terminal_cities: ValidityPeriods
    ):
        super().__init__(spark, root)
        self.terminal_cities = terminal_cities

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return cities.get_card_locations(batch_df, self.terminal_cities)

    def judge(self, state_df: DataFrame) -> DataFrame:
        return cities.find_city_changes(state_df)


class GuessingMonitor(BoundedWindowMonitor):
    """Alerts when a success follows three rejects of decreasing amounts within 20 minutes."""

    key = "card_num"
    evidence_schema = TRANSACTIONS.schema
    alert_schema = build_schema(
        card_num=TEXT,
        trans_id=TEXT,
        trans_date=TIME,
        amt=AMOUNT,
        first_dt=TIME,
        first_amt=AMOUNT,
    )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return guessing.filter_card_operations(batch_df)

    def judge(self, state_df: DataFrame) -> DataFrame:
        return guessing.find_guessing_alerts(state_df)


class RejectWindowMonitor(BoundedWindowMonitor):
    """Alerts when a terminal has too many rejects in a one-hour sliding window."""

    key = "terminal"
    evidence_time = "slot_start"
    alert_time = "window_start"
    _counts = {"operations": LONG, "rejects": LONG, "rejected_amt": TOTAL}
    evidence_schema = build_schema(terminal=TEXT, slot_start=TIME, **_counts)
    alert_schema = build_schema(terminal=TEXT, window_start=TIME, **_counts)

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return activity.aggregate_terminal_slots(batch_df)

    def judge(self, state_df: DataFrame) -> DataFrame:
        return activity.find_high_reject_windows(state_df)


class BurstMonitor(Monitor):
    """Alerts when a card has at least ``min_operations`` operations with no long gap between them.

    Burst duration is unbounded, so the state holds every burst, however small, partitioned by end
    date. New rows can only extend or merge bursts, so the raw rows need not be stored.
    """

    def __init__(self, spark: SparkSession, root: str, min_operations: int = 4):
        super().__init__(spark, root)
        self.min_operations = min_operations
        self.bursts = ChangeLog(
            spark, f"{root}/bursts", activity.BURST_SCHEMA, "last_dt"
        )
        self.alerts = ChangeLog(spark, f"{root}/alerts", activity.BURST_SCHEMA)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        row_count = batch_df.count()
        partial_bursts = activity.build_partial_bursts(batch_df, row_count)
        if self.bursts.changes.has_batch_before(batch_id):
            partial_bursts = pin(partial_bursts, "burst-pieces")
            previous_bursts = pin(
                self._reachable(batch_id, partial_bursts), "open-bursts"
            )
            row_count += previous_bursts.count()
        else:
            previous_bursts = self.bursts.read_before(batch_id)
        self.bursts.revise(
            batch_id,
            previous_bursts,
            activity.merge_bursts(
                union_by_name([partial_bursts, previous_bursts]), row_count
            ),
        )
        changes = self.bursts.changes.read_from(batch_id)
        self.alerts.record(
            batch_id, changes.where(col("operations") >= self.min_operations)
        )

    def _reachable(self, batch_id: int, partial_bursts: DataFrame) -> DataFrame:
        """Return the stored bursts that end late enough to merge with their card's new rows."""
        cutoff = plus_seconds(F.min("first_dt"), -activity.BURST_GAP_SECONDS).alias(
            "since"
        )
        min_cutoff = partial_bursts.agg(cutoff).first().since
        days = [
            d
            for d in self.bursts.changes.written_days()
            if min_cutoff and d >= min_cutoff.date()
        ]
        recent_bursts = self.bursts.read_before(batch_id, days)
        with_cutoff = lookup_join(
            recent_bursts,
            partial_bursts.groupBy("card_num").agg(cutoff),
            ["card_num"],
            "inner",
        )
        return with_cutoff.where("last_dt > since").drop("since")


class DocumentMonitor(Monitor):
    """Flags expired contracts and blocked or expired passports, once per client, day and type."""

    alert_key = ("client_id", "event_day", "event_type")
    alert_schema = build_schema(
        client_id=TEXT, event_day=DAY, event_type=TEXT, event_dt=TIME
    )

    def __init__(self, spark: SparkSession, root: str, cardholders: ValidityPeriods):
        super().__init__(spark, root)
        self.holders = cardholders
        self.alerts = ChangeLog(spark, f"{root}/alerts", self.alert_schema, "event_dt")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        hot_cards = find_hot_groups(batch_df, ["card_num"])
        violations = find_document_violations(batch_df, self.holders, hot_cards).select(
            "client_id",
            day_of("trans_date").alias("event_day"),
            col("reason").alias("event_type"),
            col("trans_date").alias("event_dt"),
        )
        new_alerts = pin(self._earliest(violations), "raised")
        stored_alerts = self.alerts.read_before(
            batch_id, collect_distinct_days(new_alerts, "event_day")
        )
        previous_alerts = stored_alerts.join(new_alerts, list(self.alert_key), "semi")
        self.alerts.revise(
            batch_id,
            previous_alerts,
            self._earliest(union_by_name([previous_alerts, new_alerts])),
        )

    def _earliest(self, alerts: DataFrame) -> DataFrame:
        return alerts.groupBy(*self.alert_key).agg(F.min("event_dt").alias("event_dt"))
