"""Size-bounded Bloom filters that prune non-matching rows before a join's shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.llm.frames import unique_column_name

# The low bits of a hash select a 64-bit filter word; the 6-bit field at each of these offsets sets one bit in it.
HASH_BIT_OFFSETS = (34, 40, 46, 52, 58)
# This load factor keeps the false positive rate below 1%.
KEYS_PER_WORD = 4
# Maximum number of rows in the broadcast filter, each holding two integers.
MAX_WORDS = 1 << 20
# Above this key count, the false positive rate is too high for the filter to be worthwhile.
MAX_KEYS = 24 * MAX_WORDS


def build_filter_words(df: DataFrame, key_hash: Column, n_words: int) -> DataFrame:
    """Build a Bloom filter as rows of ``word`` index and ``bits`` mask. ``n_words`` must be a power of two."""
    return df.groupBy(key_hash.bitwiseAND(n_words - 1).alias("word")).agg(
        F.bit_or(_bit_mask(key_hash)).alias("bits")
    )


def split_by_bloom_filter(
    df: DataFrame, key: Column | str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys_df`` and definite non-matches.

    ``keys_df`` must be materialized and have a single column of the key's type. Each row appears in exactly one
    output, and null is treated like any other value. Above ``MAX_KEYS`` keys, all rows go to the first output.
    """
    n_keys = keys_df.count()
    if n_keys > MAX_KEYS:
        return df, df.where(F.lit(False))
    n_words = min(1 << (n_keys // KEYS_PER_WORD).bit_length(), MAX_WORDS)
    word_col = unique_column_name("word", df)
    bits_col = unique_column_name("bits", df)
    bloom_df = F.broadcast(
        build_filter_words(keys_df.toDF("key"), F.xxhash64("key"), n_words).toDF(
            word_col, bits_col
        )
    )
    key_hash = F.xxhash64(key)
    might_contain = (F.col(word_col) == key_hash.bitwiseAND(n_words - 1)) & (
        _bit_mask(key_hash).bitwiseAND(F.bitwise_not(bits_col)) == 0
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def _bit_mask(key_hash: Column) -> Column:
    bit_positions = (
        F.shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in HASH_BIT_OFFSETS
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
