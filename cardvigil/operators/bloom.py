"""A blocked Bloom filter stored as a table, so it does not have to fit on a single machine.

Each key hashes to one block of two 64-bit words and sets four bits in each. The filter is built
with a ``bit_or`` per block and probed with a join on the block. At eight keys per block, it uses
three bytes per key and has a false positive rate of about 1 in 400.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from cardvigil.functions.measures import all_of, null_as_false
from cardvigil.model import LONG, build_schema
from cardvigil.operators.skew import lookup_join

KEYS_PER_BLOCK = 8
BITS_PER_WORD = 4
WORDS = ("word0", "word1")
# Maximum number of blocks in a broadcast filter, at 24 bytes each.
MAX_PREFILTER_BLOCKS = 1 << 20
BLOOM_SCHEMA = build_schema(blocks=LONG, block=LONG, **dict.fromkeys(WORDS, LONG))


def _num_blocks(capacity: int) -> int:
    return capacity // KEYS_PER_BLOCK + 1


def _block_index(key: Column | str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks)).alias("block")


def _bit_mask(key: Column | str, word: str) -> Column:
    key_hash = xxhash64(lit(word), key)
    one = lit(1).cast(LONG)
    positions = [
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_WORD)
    ]
    bits = [call_function("shiftleft", one, position) for position in positions]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_filter(df: DataFrame, key: str, capacity: int) -> DataFrame:
    """Build a Bloom filter from the non-null keys of ``df``, sized for ``capacity`` keys."""
    num_blocks = _num_blocks(capacity)
    return (
        df.where(isnotnull(key))
        .groupBy(_block_index(key, num_blocks))
        .agg(*[bit_or(_bit_mask(key, word)).alias(word) for word in WORDS])
        .withColumn("blocks", lit(num_blocks).cast(LONG))
    )


def probe_filter(
    df: DataFrame, key: str, bloom: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column``, which is false only if the key is definitely not in the filter."""
    first_row = bloom.select("blocks").first()
    with_block = df.withColumn(
        "block", _block_index(key, first_row.blocks if first_row else 1)
    )
    masks = {word: _bit_mask(key, word) for word in WORDS}
    might_contain = all_of(
        col(word).bitwiseAND(mask) == mask for word, mask in masks.items()
    )
    return lookup_join(with_block, bloom, ["block"]).select(
        *df.columns, null_as_false(might_contain).alias(output_column)
    )


def prefilter_by_keys(
    df: DataFrame, key: Column | str, keys_df: DataFrame, num_keys: int
) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``, without shuffling ``df``.

    ``keys_df`` has a single column of ``num_keys`` keys. There are no false negatives, so this can
    precede any join on those keys. The filter is broadcast, so its size is capped: beyond the cap,
    only the false positive rate increases.
    """
    capacity = min(num_keys, (MAX_PREFILTER_BLOCKS - 1) * KEYS_PER_BLOCK)
    bloom = build_filter(keys_df, keys_df.columns[0], capacity)
    bloom = bloom.select(struct("block", *WORDS).alias("_bloom_filter"))
    entry = col("_bloom_filter")
    masks = {word: _bit_mask(key, word) for word in WORDS}
    word_matches = [
        entry[word].bitwiseAND(mask) == mask for word, mask in masks.items()
    ]
    in_block = entry["block"] == _block_index(key, _num_blocks(capacity))
    return df.join(broadcast(bloom), all_of([in_block, *word_matches]), "semi")
