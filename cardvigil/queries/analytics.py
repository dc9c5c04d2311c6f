"""Queries for card registers, activity metrics, link analysis and approximate aggregations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from cardvigil.analytics import activity, links, registers, sketches, velocity
from cardvigil.fraud.context import city_timeline
from cardvigil.fraud.guessing import find_chains
from cardvigil.model import TRANSACTIONS
from cardvigil.operators.bloom import BLOOM_SCHEMA, build_filter, probe_filter
from cardvigil.queries.loading import read_pending_lines
from cardvigil.queries.workspace import LAST_LOAD_TIME, with_text_end
from cardvigil.sources.export import Export
from cardvigil.sources.transactions import parse_lines, get_valid_rows
from cardvigil.storage.scratch import scratch_path
from cardvigil.storage.tables import BatchTable, OverwriteTable

REGISTER_TIME = datetime(2024, 3, 15, 12)


def card_register_as_of(
    spark: SparkSession, data_dir: str, at: datetime = REGISTER_TIME
) -> DataFrame:
    """Return a point-in-time snapshot of cards and their holders."""
    return registers.build_card_snapshot(Export(spark, data_dir), at)


def card_stop_list(
    spark: SparkSession, data_dir: str, now: datetime = LAST_LOAD_TIME
) -> DataFrame:
    """Return active cards whose contract or passport is invalid, or will be within 30 days."""
    return registers.build_stop_list(Export(spark, data_dir), now)


def card_ownership_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ownership intervals for each card and client."""
    return with_text_end(
        registers.build_ownership_timeline(Export(spark, data_dir)), "owned_to"
    )


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's activity over the last 20 minutes, hour and day."""
    return velocity.compute_velocity_features(
        Export(spark, data_dir).read(TRANSACTIONS)
    )


def city_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily turnover by city and operation type."""
    export = Export(spark, data_dir)
    return activity.aggregate_city_turnover(
        export.read(TRANSACTIONS), city_timeline(export)
    )


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients by shared passports and phones, and report each group's blacklisted members."""
    return links.group_linked_clients(Export(spark, data_dir))


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from each client to the nearest blacklisted passport holder."""
    return links.compute_blacklist_distances(Export(spark, data_dir))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from cards with guessing chains to other cards through shared terminals."""
    transactions = Export(spark, data_dir).read(TRANSACTIONS)
    return links.propagate_risk(transactions, find_chains(transactions))


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and type, then use them to estimate active cards for three periods."""
    table = BatchTable(
        spark, scratch_path(spark, "card-sketches"), sketches.CARD_SKETCH_SCHEMA
    )
    table.append(
        sketches.build_daily_card_sketches(Export(spark, data_dir).read(TRANSACTIONS))
    )
    return sketches.estimate_active_cards(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per operation type and result."""
    return sketches.estimate_amount_quantiles(
        Export(spark, data_dir).read(TRANSACTIONS)
    )


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: cards and terminals with at least 1% of a day's transactions."""
    return sketches.find_heavy_hitters(Export(spark, data_dir).read(TRANSACTIONS))


def approx_stored_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of stored transaction IDs and probe it with IDs from pending files."""
    export = Export(spark, data_dir)
    stored = export.read(TRANSACTIONS)
    bloom_table = OverwriteTable(spark, scratch_path(spark, "stored-ids"), BLOOM_SCHEMA)
    bloom_table.replace(build_filter(stored, "trans_id", capacity=stored.count()))
    incoming = (
        get_valid_rows(parse_lines(read_pending_lines(export)))
        .where(isnotnull("trans_id"))
        .groupBy("trans_id")
        .agg(count("*").alias("incoming_rows"))
    )
    return probe_filter(incoming, "trans_id", bloom_table.read(), "maybe_stored")
