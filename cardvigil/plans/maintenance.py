"""Maintenance jobs that repair a history table or write a repartitioned copy of the facts."""

from __future__ import annotations

from pyspark.sql.functions import isnull

from cardvigil.model import TRANSACTIONS, Dimension
from cardvigil.operators.history import repair_history
from cardvigil.storage.tables import BatchTable, OverwriteTable
from cardvigil.storage.warehouse import Warehouse


def get_version_quarantine(warehouse: Warehouse, dimension: Dimension) -> BatchTable:
    return warehouse.quarantine(f"{dimension.name}_versions", dimension.history_schema)


def repair_stored_history(warehouse: Warehouse, dimension: Dimension) -> None:
    """Quarantine versions with a null key, then write the repaired history as a new snapshot."""
    table = warehouse.history(dimension)
    history = table.read()
    get_version_quarantine(warehouse, dimension).append_new(
        history.where(isnull(dimension.key))
    )
    table.replace(repair_history(dimension, history))


def copy_transactions_by_day(warehouse: Warehouse) -> OverwriteTable:
    """Overwrite a copy of all transactions, with one partition per day regardless of load."""
    path = warehouse.path("fact_transactions_by_day")
    target = OverwriteTable(
        warehouse.spark, path, TRANSACTIONS.schema, by_day="trans_date"
    )
    target.replace(warehouse.read(TRANSACTIONS))
    return target
