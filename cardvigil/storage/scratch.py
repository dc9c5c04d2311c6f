"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardvigil.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_checkpoints: ContextVar[list[str] | None] = ContextVar("own_pins", default=None)


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="cardvigil-")


def _shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] == "local":
        return _local_scratch_dir()
    raise ValueError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_scratch_dir(spark)}/{app_id}/{purpose}-{uuid4().hex}"


def pin(rows: DataFrame, purpose: str = "pinned") -> DataFrame:
    """Checkpoint a DataFrame to Parquet and read it back, truncating its lineage.

    The checkpoint survives executor loss, supports column pruning, and gives Spark accurate size
    statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, purpose)
    rows.write.parquet(path)
    if (checkpoint_paths := _scoped_checkpoints.get()) is not None:
        checkpoint_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the checkpoints that ``pin`` wrote within this context."""
    checkpoint_paths: list[str] = []
    token = _scoped_checkpoints.set(checkpoint_paths)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for path in checkpoint_paths:
            files.delete_path(spark, path)


def checkpoint_result(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Checkpoint the result of ``build`` and delete its intermediate checkpoints."""
    outer_context = copy_context()
    with temporary_pins(spark):
        return outer_context.run(pin, build(), purpose)


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
