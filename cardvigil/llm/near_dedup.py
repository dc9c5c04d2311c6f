"""Near-duplicate detection using DartMinHash LSH with exact similarity verification.

Texts whose signatures match in a whole band share a *bucket*. Two texts in a bucket are joined by
an edge if their exact weighted Jaccard similarity reaches the threshold, and each connected
component is a cluster. No connection is missed, but a bucket's pairs are never all materialised:

1. Exact duplicates are collapsed into one node.
2. Each bucket member is compared with the bucket's centre. This resolves a group of near
   duplicates in linear time.
3. In buckets that still span clusters, members are pruned if too much of their shingle weight
   occurs in no other cluster, as with texts that only share a passage.
4. Remaining members outside the centre's cluster are compared with the rest of their bucket, in
   tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from cardvigil.llm import darts
from cardvigil.llm.arrays import union_components, to_list_array, mix64
from cardvigil.llm.documents import (
    attach,
    project,
    sanitize_text,
    make_temp_column_name,
    with_struct_fields,
)
from cardvigil.llm.workers import apply_model
from cardvigil.operators.bloom import prefilter_by_keys
from cardvigil.operators.graph import connected_components
from cardvigil.operators.skew import lookup_join
from cardvigil.storage.scratch import discarding_shuffles, pin

# Exceeds the rounding error in any sum of normalised shingle weights.
ROUNDING_TOLERANCE = 1e-6
EDGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and search settings for near-duplicate detection.

    A shingle has weight 1 if it occurs once, and up to ``1 + saturation`` if it occurs often, so a
    frequently repeated line doesn't dominate the similarity score.

    With 25 bands of 5, the LSH false negative rate is 1 in 20,000 at similarity 0.8, and 1 in two
    million at 0.85. Each side of a tile is limited to about ``tile_texts`` texts and ``tile_words``
    words.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    saturation: float = 0.5
    bands: int = 25
    band_size: int = 5
    tile_texts: int = 256
    tile_words: int = 250_000

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        return counts * (1 + self.saturation) / (counts + self.saturation)

    def sketch(self, texts: pa.Array) -> pa.Array:
        counts = darts.build_shingle_sets(texts, self.shingle_words)
        signatures = darts.compute_signatures(
            counts.reweighted(self.weigh), self.bands * self.band_size
        )
        band_hashes = mix64(signatures.reshape(-1, self.band_size).sum(axis=1)).view(
            np.int64
        )
        buckets = to_list_array(band_hashes, self.bands * np.arange(len(texts) + 1))
        word_counts = pa.array(counts.totals().astype(np.int64))
        return pa.StructArray.from_arrays([word_counts, buckets], ["words", "buckets"])

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingles with their weights normalised to sum to 1."""
        sets = darts.build_shingle_sets(texts, self.shingle_words).reweighted(
            self.weigh
        )
        columns = [
            sets.elements.view(np.int64),
            sets.weights / sets.totals()[sets.owners],
        ]
        entries = pa.StructArray.from_arrays(columns, ["shingle", "share"])
        return to_list_array(
            entries, np.searchsorted(sets.owners, np.arange(len(texts) + 1))
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's probes with all its texts and return a spanning forest of matches."""
        counts = darts.build_shingle_sets(
            tile["text"].combine_chunks(), self.shingle_words
        )
        probes = np.flatnonzero(tile["probe"].to_numpy())
        left, right = np.nonzero(
            darts.compute_weighted_jaccard(counts, self.weigh, probes) >= self.threshold
        )
        nodes = tile["node"].to_numpy()
        roots = nodes[union_components(np.arange(len(nodes)), probes[left], right)]
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})

    def load(self) -> Column:
        """Return the fraction of one side of a tile that a node occupies."""
        fraction = greatest(lit(1 / self.tile_texts), col("words") / self.tile_words)
        # Decimal sums are order-independent, so a retried task produces the same blocks.
        return least(fraction, lit(1.0)).cast("decimal(7, 6)")


def _hash_text(text_column: str) -> Column:
    return unhex(substring(sha2(sanitize_text(text_column), 256), 1, 32))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(df, components, ["node"]).withColumn(
        "root", coalesce("root", "node")
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each ``centre`` and its ``company``.

    ``company`` is the total load of a node's buckets. The centre is the member with the highest.
    """
    members = nodes.select("node", "load", explode("buckets").alias("bucket"))
    bucket_load = when(count("*") > 1, F.sum("load")).alias("filled")
    members = lookup_join(
        members,
        members.groupBy("bucket").agg(bucket_load).dropna(),
        ["bucket"],
        "inner",
    )
    total_load = F.sum("filled").over(Window.partitionBy("node"))
    members = pin(members.withColumn("company", total_load).drop("filled"), "members")
    best = F.max(struct("company", col("node").alias("centre"))).alias("best")
    centres = members.groupBy("bucket").agg(best).select("bucket", "best.*")
    return lookup_join(members.drop("company"), centres, ["bucket"], "inner")


def _build_centre_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair one centre with a block of the nodes assigned to it in any bucket."""
    tile = struct("centre", _assign_block(ceil("company").cast("long"))).alias("tile")
    node_and_centre = explode(array("node", "centre")).alias("node")
    tiles = members.where("node != centre").select(tile, node_and_centre).distinct()
    return tiles.withColumn("probe", expr("node = tile.centre"))


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the non-centre members of buckets in which those members span multiple clusters.

    ``outside`` flags members that are not in the centre's cluster.
    """
    members = _with_roots(members.where("node != centre"), components)
    centre_roots = components.toDF("centre", "centre_root")
    is_outside = col("root") != coalesce("centre_root", "centre")
    members = lookup_join(members, centre_roots, ["centre"]).withColumn(
        "outside", is_outside
    )
    buckets = members.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("mixed")
    )
    unresolved = lookup_join(
        members, buckets.where("mixed").select("bucket"), ["bucket"], "semi"
    )
    return unresolved.select("bucket", "node", "root", "load", "outside")


def _find_isolated_nodes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return nodes with too much shingle weight unique to their cluster to match any other."""
    shingles = apply_model(
        texts.sparkSession,
        config.shingles,
        "array<struct<shingle: long, share: double>>",
        col("text"),
    )
    node_shingles = texts.select("node", "root", shingles.alias("shingles"))
    node_shingles = node_shingles.select("node", "root", inline("shingles"))
    overlap = node_shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("crosses")
    )
    exclusive = lookup_join(
        node_shingles, overlap.where("crosses").select("shingle"), ["shingle"], "anti"
    )
    weights = exclusive.groupBy("node").agg(F.sum("share").alias("own"))
    return weights.where(col("own") > 1 - config.threshold + ROUNDING_TOLERANCE).select(
        "node"
    )


def _build_outsider_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each of a bucket's ``outside`` blocks with itself and all later ones."""

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load")).otherwise(0))).cast("long")

    is_outside = col("outside")
    num_outer = col("outer")
    num_inner = col("inner")
    counts = members.groupBy("bucket").agg(
        count_blocks(is_outside).alias("outer"),
        count_blocks(~is_outside).alias("inner"),
        count("*").alias("members"),
        bit_xor(xxhash64("node", "outside")).alias("roll"),
    )
    # Deduplicate buckets, since different bands often produce the same set of members.
    counts = counts.where("outer > 0 AND members > 1").groupBy(
        "roll", "members", "outer", "inner"
    )
    counts = counts.agg(F.min("bucket").alias("bucket"))
    block = when(is_outside, _assign_block(num_outer)).otherwise(
        num_outer + _assign_block(num_inner)
    )
    last_block = num_outer + when(is_outside, num_inner).otherwise(0) - 1
    pairs = lookup_join(members, counts, ["bucket"], "inner").select(
        "bucket",
        "node",
        block.alias("own"),
        explode(sequence(lit(0), last_block)).alias("other"),
    )
    tile = struct("bucket", least("own", "other"), greatest("own", "other"))
    return pairs.select(tile.alias("tile"), "node", expr("own <= other AS probe"))


def _links(tiles: DataFrame, texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    tiles_with_text = lookup_join(tiles, texts, ["node"], "inner")
    return tiles_with_text.groupBy("tile").applyInArrow(
        lambda tile: config.link(tile), "node long, root long"
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node directly to the smallest node in its component, preserving connectivity."""
    if edges := [np.column_stack(batch.columns) for batch in batches]:
        nodes, endpoints = np.unique_inverse(np.concatenate(edges))
        roots = nodes[union_components(np.arange(len(nodes)), *endpoints.T)]
        yield pa.record_batch({"node": nodes, "root": roots})


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components, contracting bounded partitions first to save full-graph passes."""
    edges = pin(edges, "links")
    coalesced = edges.coalesce(edges.count() // EDGES_PER_TASK + 1)
    return connected_components(coalesced.mapInArrow(_contract_edges, edges.schema))


def _cluster_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Cluster ``texts(id, digest, text)`` and return the ``class_id`` of each ``digest``.

    ``leads`` flags the representative digest of each cluster.
    """
    sketch = apply_model(
        texts.sparkSession,
        config.sketch,
        "words long, buckets array<long>",
        col("text"),
    )
    by_digest = (
        with_struct_fields(texts, sketch)
        .withColumn("load", config.load())
        .groupBy("digest")
    )
    sketch_aggs = [first(name).alias(name) for name in ("load", "buckets")]
    nodes = by_digest.agg(F.min("id").alias("id"), *sketch_aggs)
    nodes = pin(nodes.withColumn("node", monotonically_increasing_id()), "sketches")

    members = pin(_get_bucket_members(nodes), "members")
    candidates = pin(
        nodes.select("digest", "id", "node").join(members, "node", "semi"), "met"
    )
    texts = prefilter_by_keys(
        texts, "digest", candidates.select("digest"), candidates.count()
    )
    texts = lookup_join(texts, candidates, ["digest", "id"], "inner")
    texts = pin(texts.select("node", "text").dropDuplicates(["node"]), "texts")

    components = _find_components(_links(_build_centre_tiles(members), texts, config))
    unresolved = pin(_find_unresolved_members(members, components), "unsettled")
    if not unresolved.isEmpty():
        unresolved_texts = texts.join(
            unresolved.select("node", "root").distinct(), "node"
        )
        isolated_nodes = pin(_find_isolated_nodes(unresolved_texts, config), "loners")
        tiles = _build_outsider_tiles(unresolved.join(isolated_nodes, "node", "anti"))
        components = _find_components(components.union(_links(tiles, texts, config)))

    nodes = _with_roots(nodes.select("digest", "id", "node"), components)
    representative = F.min(struct(isnull("id"), "id", "digest"))
    representatives = nodes.groupBy("root").agg(representative.alias("first"))
    clusters = lookup_join(nodes, representatives, ["root"], "inner")
    return clusters.selectExpr(
        "digest", "first.id AS class_id", "digest = first.digest AS leads"
    )


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    ids = col(id_column).cast("long")
    texts = project(
        docs, id=ids, digest=_hash_text(text_column), text=sanitize_text(text_column)
    )
    with discarding_shuffles(docs.sparkSession):
        return _cluster_texts(texts, config)


def assign_near_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Append ``class_id``, the smallest id in each row's cluster of near-duplicate documents.

    Whole texts are lower-cased and split on whitespace. Texts shorter than a shingle match only if
    all their words do, so null, empty and blank texts form one cluster. Rows are clustered by text
    alone, regardless of id, and ``class_id`` is null if all ids in the cluster are null.
    """
    clusters = _cluster_documents(docs, config, id_column, text_column).drop("leads")
    return attach(docs, clusters, {"digest": _hash_text(text_column)})


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster unchanged, breaking ties arbitrarily."""
    key_column = make_temp_column_name()
    rank_column = make_temp_column_name()
    clusters = _cluster_documents(docs, config, id_column, text_column).where("leads")
    representatives = clusters.select(
        struct("digest", col("class_id").alias("id")).alias(key_column)
    )
    join_key = struct(
        _hash_text(text_column).alias("digest"), col(id_column).cast("long").alias("id")
    )
    # Spark also applies the per-key row limit before the shuffle, and the join reuses that shuffle.
    row_number = F.row_number().over(Window.partitionBy(key_column).orderBy(id_column))
    deduped = (
        docs.withColumn(key_column, join_key)
        .withColumn(rank_column, row_number)
        .where(col(rank_column) == 1)
    )
    return deduped.join(representatives, key_column, "semi").drop(
        key_column, rank_column
    )
