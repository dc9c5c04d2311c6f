"""Helpers for running NumPy code on executors, over Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import cardvigil
from cardvigil.llm.arrays import slice_by_bytes
from cardvigil.storage import files
from cardvigil.storage.scratch import scratch_path

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size, unless already configured.

    Spark's default suits narrow rows. With full documents, each worker would hold hundreds of MB.
    """
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(cardvigil.__file__).parent
    # If the package was imported from an archive, ``--py-files`` has already distributed it.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = files.qualify_path(spark, f"{scratch_path(spark, package_dir.name)}.zip")
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def apply_model(
    spark: SparkSession,
    model: Callable[..., pa.Array],
    result_type: str,
    *inputs: Column,
    slab_bytes: int = 1 << 20,
) -> Column:
    """Broadcast a model of bounded size and apply it as an Arrow UDF.

    Batches are sliced by the byte size of the first input, according to ``slab_bytes``. Workers
    reuse the model and its cached state across tasks.
    """
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def run_model(*arrays: pa.Array) -> pa.Array:
        slices = slice_by_bytes(arrays[0], slab_bytes)
        return pa.concat_arrays(
            [
                broadcast_model.value(*[array[row_slice] for array in arrays])
                for row_slice in slices
            ]
        )

    # Mark the UDF nondeterministic so Catalyst doesn't re-evaluate it for a filter on its result.
    return arrow_udf(run_model, result_type).asNondeterministic()(*inputs)
