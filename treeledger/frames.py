"""DataFrame helpers that control expression evaluation, broadcasts and shuffles in a query plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, broadcast, col, expr, inline, struct

from treeledger.session import fits_broadcast

MAX_BLOOM_FILTER_WORDS = 2**23
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4
# Paths compress well, so a hash table of them exceeds Spark's file-based size estimate by roughly this factor.
_BROADCAST_EXPANSION_FACTOR = 16


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that uses it, but cannot inline a generator's output.
    """
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def shuffle_if_large(keys_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join unless the join keys fit within the broadcast threshold once decompressed."""
    return (
        keys_df
        if fits_broadcast(keys_df, _BROADCAST_EXPANSION_FACTOR)
        else keys_df.hint("merge")
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep all rows whose key is in `keys_df`, with a false positive rate under 1%. Use before an exact join.

    `df` is not shuffled if the keys, or a Bloom filter with one 64-bit word per four keys, can be broadcast.
    Falls back to a regular semi-join if the filter would exceed `MAX_BLOOM_FILTER_WORDS` words.
    """
    keys_df = keys_df.select(*join_keys)
    if (
        fits_broadcast(keys_df, _BROADCAST_EXPANSION_FACTOR)
        or (num_words := keys_df.count() // _KEYS_PER_WORD + 1) > MAX_BLOOM_FILTER_WORDS
    ):
        return df.join(keys_df, list(join_keys), "left_semi").select(df.columns)
    hash_sql = f"xxhash64({', '.join(join_keys)})"
    word_index = expr(
        f"pmod(shiftright({hash_sql}, {6 * _BITS_PER_KEY}), {max(num_words, 2**16)})"
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    join_condition = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_filter_df), join_condition, "left_semi")
