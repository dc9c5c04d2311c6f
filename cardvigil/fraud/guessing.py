"""Detect balance guessing: rejected attempts with decreasing amounts, followed by a success.

Unlike the daily rule, these checks use only the transactions, deduplicate rows and can span
midnight.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    floor,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from cardvigil.fraud.rules import (
    GUESS_WINDOW_SECONDS,
    began_within,
    matches_guessing_pattern,
    build_lag_specs,
)
from cardvigil.functions.measures import null_as_false, rejected, succeeded, total
from cardvigil.functions.times import (
    DAY_SECONDS,
    MINUTE,
    seconds_since_year_one,
    seconds_between,
)
from cardvigil.model import INT, SUCCESS, TRANSACTIONS, build_schema
from cardvigil.operators.frames import literal_frame, union_by_name
from cardvigil.operators.sequences import Sequences, running_min
from cardvigil.operators.skew import (
    HotGroups,
    find_hot_groups,
    hot_groups_by,
    lookup_join,
)
from cardvigil.session import run_concurrently
from cardvigil.storage.scratch import pin

OPERATION_ORDER = [
    "trans_date",
    "trans_id",
    "oper_type",
    "amt",
    "oper_result",
    "terminal",
]


def filter_card_operations(transactions: DataFrame) -> DataFrame:
    """Keep the transactions with a non-null card number and timestamp."""
    has_card_and_time = isnotnull("card_num") & isnotnull("trans_date")
    return transactions.select(*TRANSACTIONS.columns).where(has_card_and_time)


def _get_candidate_sequences(
    transactions: DataFrame, min_rejects: int, window_seconds: int
) -> Sequences:
    """Return each card's ordered, deduplicated operations in time slots with enough rejects.

    A guessing sequence spans at most two adjacent slots of ``window_seconds``, so counting rejects
    per pair of slots prunes nearly all rows before sorting. Rows on either side of a dropped slot
    become adjacent, but are too far apart to belong to the same guessing sequence.
    """
    slot_keys = ["card_num", "slot"]
    slot = floor(seconds_since_year_one("trans_date") / window_seconds)
    operations = filter_card_operations(transactions).withColumn("slot", slot)
    candidate_slots = (
        operations.where(rejected())
        .selectExpr("card_num", "explode(array(slot, slot + 1)) AS later_slot")
        .groupBy("card_num", "later_slot")
        .count()
        .where(col("count") >= min_rejects)
        .selectExpr("card_num", "explode(array(later_slot - 1, later_slot)) AS slot")
    )
    tasks = [
        partial(pin, candidate_slots, "suspect-slots"),
        partial(hot_groups_by, operations, [slot_keys, ["card_num"]]),
    ]
    materialized_slots, (hot_slots, hot_cards) = run_concurrently(
        transactions.sparkSession, tasks
    )

    def filter_candidates(df: DataFrame, hot: HotGroups | None) -> DataFrame:
        return lookup_join(
            df, materialized_slots, slot_keys, "semi", hot and hot_slots
        ).drop("slot")

    return Sequences.split(
        operations,
        ["card_num"],
        OPERATION_ORDER,
        hot_cards,
        distinct=True,
        expand=filter_candidates,
    )


def find_guessing_alerts(
    transactions: DataFrame,
    rejects: int = 3,
    window_seconds: int = GUESS_WINDOW_SECONDS,
) -> DataFrame:
    """Find successes that follow ``rejects`` failed guesses, with the first one's time and amount."""
    df = (
        _get_candidate_sequences(transactions, rejects, window_seconds)
        .shift(**build_lag_specs(rejects))
        .rows()
    )
    return df.where(
        matches_guessing_pattern(rejects) & began_within(window_seconds, rejects)
    ).select(
        "card_num",
        "trans_id",
        "trans_date",
        "amt",
        col(f"date_back{rejects}").alias("first_dt"),
        col(f"amt_back{rejects}").alias("first_amt"),
    )


def find_chains(
    transactions: DataFrame,
    min_rejects: int = 3,
    window_seconds: int = GUESS_WINDOW_SECONDS,
) -> DataFrame:
    """Return one row per variable-length chain, with its success, reject count and first reject.

    A reject continues a run if the next amount is lower. A backward running minimum finds the row
    that ends each run. If that row is a success, the run's rejects less than ``window_seconds``
    before it form its chain.
    """
    continues_run = null_as_false(rejected() & (col("amt") > col("next_amt")))
    run_end = col("stop")
    within_window = seconds_between("trans_date", run_end.trans_date) < window_seconds
    return (
        _get_candidate_sequences(transactions, min_rejects, window_seconds)
        .shift(next_amt=("amt", 1), last_result=("oper_result", -1))
        .where(rejected() | rejected("last_result"))
        .running(
            backward=True,
            stop=running_min(when(~continues_run, struct(*OPERATION_ORDER))),
        )
        .rows()
        .where(continues_run & (run_end.oper_result == SUCCESS) & within_window)
        .groupBy("card_num", "stop")
        .agg(
            count("*").alias("rejects"),
            F.min("trans_date").alias("first_dt"),
            F.max("amt").alias("first_amt"),
        )
        .where(col("rejects") >= min_rejects)
        .select(
            *["card_num", "stop.trans_id", "stop.trans_date", "stop.amt"],
            *["rejects", "first_dt", "first_amt"],
        )
    )


def backtest_thresholds(
    transactions: DataFrame,
    reject_counts: Sequence[int] = (2, 3, 4),
    minute_limits: Sequence[int] = (5, 10, 20, 40),
) -> DataFrame:
    """Count the alerts that each pair of thresholds would have raised, in a single pass."""
    threshold_pairs = list(product(reject_counts, minute_limits))
    match_exprs = [
        when(
            matches_guessing_pattern(rejects) & began_within(minutes * MINUTE, rejects),
            struct(lit(rejects).alias("rejects"), lit(minutes).alias("limit_minutes")),
        )
        for rejects, minutes in threshold_pairs
    ]
    alerts = (
        _get_candidate_sequences(
            transactions, min(reject_counts), max(minute_limits) * MINUTE
        )
        .shift(**build_lag_specs(max(reject_counts)))
        .rows()
        .where(matches_guessing_pattern(min(reject_counts)))
        .select("card_num", "amt", inline(array_compact(array(*match_exprs))))
    )
    threshold_schema = build_schema(rejects=INT, limit_minutes=INT)
    threshold_grid = literal_frame(
        transactions.sparkSession, threshold_pairs, threshold_schema
    )
    return (
        union_by_name([alerts, threshold_grid])
        .groupBy("rejects", "limit_minutes")
        .agg(
            count("card_num").alias("alerts"),
            count_distinct("card_num").alias("cards"),
            total("amt").alias("amt_total"),
        )
    )


def find_common_purchase_points(
    transactions: DataFrame,
    chains: DataFrame,
    lookback_days: int = 14,
    min_cards: int = 2,
) -> DataFrame:
    """Find terminals where several cards paid in the days before their first guessing chain.

    The cards may have been skimmed there. ``misused_share`` distinguishes a compromised terminal
    from one that is merely popular.
    """
    onsets = pin(
        chains.groupBy("card_num").agg(F.min("first_dt").alias("onset")), "onsets"
    )
    payments = transactions.where(
        succeeded() & isnotnull("card_num") & isnotnull("terminal")
    )
    within_lookback = seconds_between("trans_date", "onset").between(
        1, lookback_days * DAY_SECONDS
    )
    visit_time = when(within_lookback, col("trans_date"))
    return (
        lookup_join(
            payments, onsets, ["card_num"], hot=find_hot_groups(payments, ["card_num"])
        )
        .groupBy("terminal", "card_num")
        .agg(
            F.min(visit_time).alias("first_visit"),
            F.max(visit_time).alias("last_visit"),
        )
        .groupBy("terminal")
        .agg(
            count("first_visit").alias("misused_cards"),
            F.min("first_visit").alias("first_visit_dt"),
            F.max("last_visit").alias("last_visit_dt"),
            count("*").alias("all_cards"),
        )
        .where(col("misused_cards") >= min_cards)
        .withColumn("misused_share", col("misused_cards") / col("all_cards"))
    )
