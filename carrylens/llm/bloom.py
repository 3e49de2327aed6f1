"""A blocked Bloom filter, built and probed using only DataFrame operations.

A key sets one bit in each of the eight words of a single 512-bit block (Putze, Sanders and
Singler, 2007). Each block is one row, so building is an aggregation and a probe is one lookup.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from carrylens.llm.tables import write_and_reload

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 32 * 1024 * 1024

_WORD_COLUMNS = [f"_word{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with ``n_blocks`` blocks. Only non-empty blocks are stored in ``blocks``."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, keys: DataFrame, key_col: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BloomFilter":
        """Build a filter on ``key_col``, capped at ``max_bytes`` at the cost of more false positives."""
        required_blocks = math.ceil(keys.count() * BITS_PER_KEY / (8 * _BLOCK_BYTES))
        n_blocks = max(1, min(required_blocks, max_bytes // _BLOCK_BYTES))
        word_aggs = [
            bit_or(mask).alias(word_col)
            for word_col, mask in _bit_masks(key_col).items()
        ]
        return cls(
            write_and_reload(
                keys.groupBy(_block_index(key_col, n_blocks)).agg(*word_aggs)
            ),
            n_blocks,
        )

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add the boolean column ``output_col``, which is false only if the key is definitely absent."""
        bit_checks = [
            col(word_col).bitwiseAND(mask) != 0
            for word_col, mask in _bit_masks(key_col).items()
        ]
        return (
            df.select("*", _block_index(key_col, self.n_blocks))
            .join(broadcast(self.blocks), "_block", "left")
            .select(
                *df.columns,
                coalesce(reduce(and_, bit_checks), lit(False)).alias(output_col),
            )
        )


def _block_index(key_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), key_col), lit(n_blocks)).alias("_block")


def _bit_masks(key_col: str) -> dict[str, Column]:
    """Return a single-bit mask per word column, each derived from six bits of the key's hash."""
    positions = (
        shiftright(xxhash64(key_col), 6 * i).bitwiseAND(63)
        for i in range(len(_WORD_COLUMNS))
    )
    one = lit(1).cast("long")
    masks = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return dict(zip(_WORD_COLUMNS, masks, strict=True))
