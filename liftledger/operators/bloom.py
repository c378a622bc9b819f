"""Approximate semi join using a Bloom filter, for key sets too large to broadcast.

This is a split block Bloom filter: each block has eight words, and a key sets one bit in each word of one block. The
filter is therefore an ordinary table, built with one aggregation and probed with one broadcast join. It takes two
bytes per key and has a false positive rate of 1 in 800.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.sources.scratch import materialize

_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)
_KEYS_PER_BLOCK = 32
# With more keys per block, the false positive rate would exceed one third.
_MAX_KEYS_PER_BLOCK = 128


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``n_blocks`` blocks. Only blocks with at least one bit set are stored."""

    blocks: DataFrame
    n_blocks: int

    def passing(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose 64-bit ``key_hash`` is in the filter, plus a few false positives, without a shuffle."""
        return self._probed(rows, key_hash, "left_semi")

    def stopped(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose key is definitely not in the filter: the complement of ``passing``."""
        return self._probed(rows, key_hash, "left_anti")

    def _probed(self, rows: DataFrame, key_hash: Column, how: str) -> DataFrame:
        hashed = rows.withColumns(_hash_positions(key_hash, self.n_blocks))
        bit_checks = (
            F.getbit(word, _bit_index(index)) == 1
            for index, word in enumerate(_WORD_COLUMNS)
        )
        condition = reduce(and_, bit_checks, F.col("_block") == F.col("_number"))
        return hashed.join(F.broadcast(self.blocks), condition, how).drop(
            "_block", "_bits"
        )


def build_bloom_filter(
    rows: DataFrame, key_hash: Column, n_rows: int, max_bytes: int
) -> BloomFilter | None:
    """Build a filter from the keys of ``n_rows`` rows. Return None if ``max_bytes`` is too small for a useful one."""
    n_blocks = min(n_rows // _KEYS_PER_BLOCK + 1, max_bytes // _BLOCK_BYTES)
    if n_rows >= n_blocks * _MAX_KEYS_PER_BLOCK:
        return None
    # Deduplicate first so that a hot key can't overload one task. Then repartition by block before aggregating: each
    # task sees few keys per block, so its partial aggregates would be larger than the keys themselves.
    hashes = rows.select(key_hash.alias("_hash")).distinct()
    positions = (
        hashes.withColumns(_hash_positions(F.col("_hash"), n_blocks))
        .drop("_hash")
        .repartition("_block")
    )
    one = F.lit(1).cast("bigint")
    words = (
        F.bit_or(F.call_function("shiftleft", one, _bit_index(index))).alias(word)
        for index, word in enumerate(_WORD_COLUMNS)
    )
    return BloomFilter(
        materialize(positions.groupBy(F.col("_block").alias("_number")).agg(*words)),
        n_blocks,
    )


def _hash_positions(key_hash: Column, n_blocks: int) -> dict[str, Column]:
    return {"_block": F.pmod(key_hash, F.lit(n_blocks)), "_bits": F.xxhash64(key_hash)}


def _bit_index(word_index: int) -> Column:
    return F.shiftright("_bits", 6 * word_index).bitwiseAND(63).cast("int")
