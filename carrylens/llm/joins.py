"""Lookup joins for a corpus: a Bloom filter join to reduce shuffle, and a salted join for skew."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from carrylens.llm.bloom import MAX_FILTER_BYTES, BloomFilter

NUM_SALTS = 1024


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, *, by: str
) -> DataFrame:
    """Run an inner or left join, salting the join key with a hash of the ``by`` column.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no
    cost, while a heavily skewed key is spread over up to ``NUM_SALTS`` tasks.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(by), lit(NUM_SALTS)))
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], how).drop("_salt")


def join_with_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    join: Callable[[DataFrame, DataFrame, str, str], DataFrame] = DataFrame.join,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Left join a lookup table that matches few rows and may be too large to broadcast.

    A Bloom filter of its keys is broadcast instead. Rows rejected by the filter skip the shuffle.
    Only the remaining rows go through the exact ``join``, which resolves false positives.
    """
    probed_df = BloomFilter.of(lookup_df, key, max_filter_bytes).probe(df, key, "_hit")
    hits_df, misses_df = (
        probed_df.where(col("_hit") == is_hit).drop("_hit") for is_hit in (True, False)
    )
    return join(hits_df, lookup_df, key, "left").unionByName(
        misses_df, allowMissingColumns=True
    )
