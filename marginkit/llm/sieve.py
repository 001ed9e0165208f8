"""Helpers that avoid shuffling or sorting wide rows in selective joins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the Bloom filter, which bounds the broadcast size.
_BLOOM_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 3
# Above this many keys, the false positive rate is too high for the filter to be useful.
_CAPACITY = 24 * _BLOOM_FILTER_WORDS


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` may be in `build_df` and those that cannot match.

    Uses a broadcast blocked Bloom filter, so `rows` is not shuffled. The join key must have the
    same type on both sides, and null keys match each other.
    """
    if build_df.count() > _CAPACITY:
        return rows, rows.limit(0)
    word_index = F.pmod(F.xxhash64(key), F.lit(_BLOOM_FILTER_WORDS))
    bits = [
        F.expr(f"shiftleft(1L, pmod(hash({key}, {n}), 64))")
        for n in range(_BITS_PER_KEY)
    ]
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_df = F.broadcast(
        build_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_df, may_match, "left_semi"), rows.join(
        bloom_df, may_match, "left_anti"
    )


def hint_shuffle_hash(build_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with the narrow side as build side to avoid sorting the wide side."""
    return build_df.hint("shuffle_hash")
