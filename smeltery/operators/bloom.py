"""A Bloom filter stored as a DataFrame, so it can scale beyond the memory of a single machine."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup
from smeltery.session import is_small
from smeltery.storage.scratch import materialize

# Three keys per 64-bit word, each setting six bits, give a false positive rate of about 0.15%.
KEYS_PER_WORD = 3
BITS_PER_KEY = 6
MAX_BROADCAST_WORDS = 4_000_000

# A prefilter ahead of an exact match can be denser: a false positive only costs shuffling that key's rows.
_PREFILTER_KEYS_PER_WORD = 6
MAX_SCREEN_WORDS = 1_000_000


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of `size` words. All bits of a key are in one word, so a probe is a single join."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> BloomFilter:
        """Build a filter from the values of the `key` column."""
        size = df.agg(F.approx_count_distinct(key)).first()[0] // KEYS_PER_WORD + 64
        words = df.groupBy(_word(key, size).alias("_word")).agg(
            F.bit_or(_bits(key)).alias("_bits")
        )
        return cls(materialize(words), size)

    @property
    def fits_in_memory(self) -> bool:
        """Whether the filter is small enough to broadcast, so that probing needs no shuffle."""
        return self.size <= MAX_BROADCAST_WORDS

    def surely_absent(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose `key` is definitely not in the set. A few absent keys are missed as false positives."""
        words = F.broadcast(self.words) if self.fits_in_memory else self.words
        probed = lookup(df.withColumn("_word", _word(key, self.size)), words, ["_word"])
        unset_bits = F.bitwise_not(F.coalesce("_bits", F.lit(0).cast("bigint")))
        return probed.where(_bits(key).bitwiseAND(unset_bits) != 0).drop(
            "_word", "_bits"
        )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match a row of `keys` and rows that definitely don't.

    Matching is null-safe. Both inputs are read more than once, so they should be materialized. If `df` is small, the
    shuffle isn't worth avoiding and all rows are returned as possible matches.
    """
    if is_small(df):
        return df, df.limit(0)
    size = min(keys.count() // _PREFILTER_KEYS_PER_WORD + 64, MAX_SCREEN_WORDS)
    key_hash = F.xxhash64(*keys.columns)
    word_index = _word(key_hash, size)
    bitmask = _bits(key_hash)
    words = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = df.withColumn("_word", word_index).join(
        F.broadcast(words), "_word", "left"
    )
    might_contain = (
        bitmask.bitwiseAND(F.bitwise_not(F.coalesce("_bits", F.lit(0)))) == 0
    )
    return probed.where(might_contain).drop("_word", "_bits"), probed.where(
        ~might_contain
    ).drop("_word", "_bits")


def _word(key: str | Column, size: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("word")), F.lit(size).cast("bigint"))


def _bits(key: str | Column) -> Column:
    key_hash = F.xxhash64(key, F.lit("bits"))
    positions = (
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
