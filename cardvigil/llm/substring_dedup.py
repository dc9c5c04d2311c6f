"""Exact deduplication of long byte substrings across a corpus, using sharded suffix arrays.

Texts are split into passages so that equal windows (substrings of the given length) always fall in
passages with the same anchor (see ``passages``). Shards can therefore be sorted independently:

1. Skip passages with a unique anchor, since they cannot contain a duplicate.
2. Deduplicate the remaining passages and route those with the same anchor to one shard.
3. Sort each shard's suffixes so equal windows are adjacent, and find the first occurrence of each.
4. Remove every window of the candidate passages that no shard reports as a first occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from cardvigil.llm.documents import (
    DOCUMENT_KEY,
    attach,
    build_document_key,
    project,
    make_temp_column_name,
    with_struct_fields,
)
from cardvigil.llm.passages import WindowSearch
from cardvigil.llm.spill import MemoryBudget
from cardvigil.llm.workers import apply_model, prepare_workers
from cardvigil.operators.skew import lookup_join
from cardvigil.storage.scratch import discarding_shuffles, pin

RUN_SCHEMA = "id long, fingerprint long, start int, windows int"
# An anchor with more distinct passages than this gets its own shard key.
SMALL_ANCHOR_PASSAGES = 16
MAX_ANCHOR_PASSAGES = 100_000
SHARD_BYTES = 128 << 20


def _find_candidate_passages(texts: DataFrame, search: WindowSearch) -> DataFrame:
    """Return the passages whose anchor occurs more than once.

    Later occurrences within a chunk (``echo``) are known candidates and need no co-location. They
    are salted to avoid skew, so even a hot anchor sends its task only one row per chunk of texts.
    Sorting the texts ensures that a retried task salts the same rows.
    """
    schema = f"{RUN_SCHEMA}, anchor long, digest long, repeated boolean, echo boolean"
    salt = when(col("echo"), F.hash(*DOCUMENT_KEY, "start", spark_partition_id()))
    passages = texts.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        search.passages, schema
    )
    is_shared = col("repeated") | (
        F.count("*").over(Window.partitionBy("anchor", "salt")) > 1
    )
    candidates = (
        passages.withColumn("salt", salt)
        .withColumn("shared", is_shared)
        .where("shared")
    )
    return candidates.select(*DOCUMENT_KEY, "start", "windows", "anchor", "digest")


def _earliest(runs: DataFrame, *group_columns: str) -> DataFrame:
    first_position = F.min(struct(isnull("id"), *DOCUMENT_KEY, "start")).alias("place")
    earliest = runs.groupBy(*group_columns, "windows").agg(first_position)
    return earliest.select(
        "place.id", "place.fingerprint", "place.start", "windows", *group_columns
    )


def _assign_shard_keys(candidates: DataFrame, max_anchor_passages: int) -> DataFrame:
    """Deduplicate passages, then add a ``shard`` key and a ``crowded`` flag for hot anchors.

    A small anchor's key is the minimum fingerprint of the texts containing it. All anchors of a
    long duplicate thus go to the same shard, where their overlapping passages are stored only once.
    """
    passages = _earliest(candidates, "anchor", "digest")
    count = F.count("*")
    shard_key = when(count > SMALL_ANCHOR_PASSAGES, col("anchor")).otherwise(
        F.min("fingerprint")
    )
    routes = passages.groupBy("anchor").agg(
        shard_key.alias("shard"),
        (count > max(max_anchor_passages, SMALL_ANCHOR_PASSAGES)).alias("crowded"),
    )
    return lookup_join(passages, routes, ["anchor"], "inner").drop("anchor", "digest")


def _split_hot_passages(runs: DataFrame, length: int) -> DataFrame:
    """Explode the passages of hot anchors into single windows, each sharded by its own hash."""
    offset, is_hot = col("step"), col("crowded")
    offsets = explode(sequence(lit(0), when(is_hot, col("windows") - 1).otherwise(0)))
    window = substring("text", offset + 1, length)
    window_columns = {"text": window, "shard": xxhash64(window), "windows": lit(1)}
    updated_columns = {
        name: when(is_hot, value).otherwise(col(name))
        for name, value in window_columns.items()
    }
    windows = runs.withColumn("step", offsets).withColumns(updated_columns)
    return _earliest(
        windows.withColumn("start", col("start") + offset), "shard", "text"
    )


def _shard_runs(
    runs: DataFrame, routed_passages: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Repartition runs into shards sorted in corpus order. Shard count scales with data size."""
    windows = col("windows").cast("long")
    is_hot = col("crowded")
    max_run_bytes = when(is_hot, windows * length).otherwise(windows + length - 1)
    total_bytes, has_hot_anchors = routed_passages.agg(
        F.sum(max_run_bytes), bool_or(is_hot)
    ).first()
    if has_hot_anchors:
        runs = _split_hot_passages(runs, length)
    min_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = runs.repartition(
        max(min_partitions, (total_bytes or 0) // shard_bytes + 1), "shard"
    )
    return shards.sortWithinPartitions(asc_nulls_last("id"), "fingerprint", "start")


def _collect_runs_by_document(
    runs: DataFrame, output_column: str, *extra_columns: str
) -> DataFrame:
    """Collect each document's distinct runs. It has fewer runs than bytes, bounding the array."""
    sorted_runs = sort_array(collect_set(struct("start", "windows", *extra_columns)))
    return runs.groupBy(*DOCUMENT_KEY).agg(sorted_runs.alias(output_column))


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    budget: MemoryBudget = MemoryBudget(),
    max_anchor_passages: int = MAX_ANCHOR_PASSAGES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add each full text's ``removed`` byte spans ``(start, end)`` and its ``kept_bytes``.

    A byte is removed if it is in a substring of ``length`` bytes that also starts earlier: in a
    document with a smaller id, or earlier in the same one. Substrings may overlap, never cross
    documents, and are matched against the original input. ``kept_bytes`` may be invalid UTF-8.

    Nothing is removed from null, empty or shorter texts. Duplicate rows count as one document and
    are not deduplicated against each other. Different texts with the same id are ordered by hash.

    There is one shard per shuffle partition, or more if the average would exceed ``shard_bytes``.
    A shard that exceeds ``budget`` is sorted on disk, and an anchor with more than
    ``max_anchor_passages`` is spread across all shards. These settings do not affect the result.
    """
    spark = docs.sparkSession
    search = WindowSearch(length, budget)
    prepare_workers(spark)
    keys = build_document_key(id_column, text_column)
    runs_column = make_temp_column_name()
    text = coalesce(col(text_column).cast("binary"), lit(b""))
    with discarding_shuffles(spark):
        candidates = pin(
            _find_candidate_passages(project(docs, **keys, text=text), search),
            "suspects",
        )
        routed_passages = pin(
            _assign_shard_keys(candidates, max_anchor_passages), "routes"
        )

    docs_with_runs = attach(
        docs,
        _collect_runs_by_document(routed_passages, runs_column, "shard", "crowded"),
        keys,
    )
    docs_with_runs = project(
        docs_with_runs.where(isnotnull(runs_column)),
        **keys,
        text=text,
        runs=col(runs_column),
    )
    schema = f"{RUN_SCHEMA}, shard long, crowded boolean, text binary"
    shards = _shard_runs(
        docs_with_runs.mapInArrow(search.copy_out, schema),
        routed_passages,
        length,
        shard_bytes,
    )
    first_occurrences = shards.mapInArrow(search.originals, RUN_SCHEMA)

    signed_runs = candidates.select(*first_occurrences.columns, lit(1).alias("sign"))
    signed_runs = signed_runs.union(first_occurrences.withColumn("sign", lit(-1)))
    result_type = "removed array<struct<start: long, end: long>>, kept_bytes binary"
    dedup_result = apply_model(spark, search.cut, result_type, text, col(runs_column))
    return with_struct_fields(
        attach(docs, _collect_runs_by_document(signed_runs, runs_column, "sign"), keys),
        dedup_result,
    ).drop(runs_column)
