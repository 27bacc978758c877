"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) for prefiltering rows before a shuffle join."""

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.session import stored

# A block is a row of eight 64-bit words, and a key sets one bit in each. With this many keys
# per block, the false positive rate is about 1 in 300.
KEYS_PER_BLOCK = 40
# Caps the bit array at 32 MB. Exceeding 20 million keys only raises the false positive rate.
MAX_BLOCKS = 500_000

_BLOCK = "_block"
_WORDS = [f"_word{i}" for i in range(8)]


class BloomFilter:
    """A broadcastable Bloom filter over roughly `count` 64-bit hashes in the column `key`."""

    def __init__(
        self, keys_df: DataFrame, key: str, count: int, max_blocks: int = MAX_BLOCKS
    ):
        self._block = F.pmod(
            F.xxhash64(key),
            F.lit(min(max(ceil(count / KEYS_PER_BLOCK), 1), max_blocks)),
        )
        self._bits = {word: _bit_mask(key, i) for i, word in enumerate(_WORDS)}
        word_aggs = (F.bit_or(mask).alias(word) for word, mask in self._bits.items())
        # Shuffle before aggregating, because a key is much smaller than a partially aggregated block.
        partitioned_keys = keys_df.select(key, self._block.alias(_BLOCK)).repartition(
            _BLOCK
        )
        self._blocks = stored(partitioned_keys.groupBy(_BLOCK).agg(*word_aggs))

    def screened(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus a few false positives, without a shuffle."""
        return df.join(F.broadcast(self._blocks), self._passes()).drop(_BLOCK, *_WORDS)

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the complement of `screened`: rows whose key is definitely not in the filter."""
        return df.join(F.broadcast(self._blocks), self._passes(), "left_anti")

    def _passes(self) -> Column:
        bit_checks = (
            F.col(word).bitwiseAND(mask) != 0 for word, mask in self._bits.items()
        )
        return reduce(and_, bit_checks, self._block == F.col(_BLOCK))


def _bit_mask(key: str, word_index: int) -> Column:
    bit_position = F.shiftright(key, 6 * word_index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
