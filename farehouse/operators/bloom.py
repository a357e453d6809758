"""A distributed Bloom filter, stored as a DataFrame so that it can scale beyond a single machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits for a key fall in one 64-bit word, so
the filter is built with an aggregation and probed with a join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import lookup_join

# Two bytes per key and six bits set per key give a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_SET_PER_KEY = 6


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. `words` has the columns `word_no` and `bits`; all-zero words are omitted."""

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, df: DataFrame, key_hash: Column) -> "BloomFilter":
        word_count = max(1, math.ceil(df.count() / KEYS_PER_WORD))
        probes = _with_bloom_probe(df, key_hash, word_count)
        return cls(
            probes.groupBy("word_no").agg(F.bit_or("_mask").alias("bits")), word_count
        )

    def screen(
        self, df: DataFrame, key_hash: Column, output_col: str, keep: list[str]
    ) -> DataFrame:
        """Return the `keep` columns and a boolean `output_col` that is false only if the key is definitely absent."""
        probes = _with_bloom_probe(df, key_hash, self.word_count).select(
            *keep, "word_no", "_mask"
        )
        might_contain = (
            F.col("bits").bitwiseAND(F.col("_mask")).eqNullSafe(F.col("_mask"))
        )
        return lookup_join(probes, self.words, ["word_no"]).select(
            *keep, might_contain.alias(output_col)
        )


def _with_bloom_probe(df: DataFrame, key_hash: Column, word_count: int) -> DataFrame:
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_bits, {6 * n}) & 63))"
        for n in range(BITS_SET_PER_KEY)
    )
    hashed = df.withColumns(
        {"word_no": F.pmod(key_hash, F.lit(word_count)), "_bits": F.xxhash64(key_hash)}
    )
    return hashed.withColumn("_mask", F.expr(mask))
