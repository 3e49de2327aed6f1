"""Joins, reductions, sorts and row replication that stay balanced when keys are skewed."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Task memory scales with the number of rows sorted, regardless of how well they compress.
ROWS_PER_TASK = 500_000

# At most 1 / _HOT_KEY_FRACTION keys can be hot, which bounds the broadcast part of a lookup table.
_HOT_KEY_FRACTION = 0.002
_COPIES_PER_CHUNK = 10_000
_KEY_BUCKETS = 1024


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join possibly skewed rows to a flat lookup table with one row per key.

    Supports inner joins and all left join types. The lookup's size is estimated eagerly, and it
    is broadcast if small enough. Otherwise one pass over the rows detects hot keys, which use a
    broadcast join, while the remaining keys use a sort-merge join.
    """
    keys = list(keys)
    if _estimate_size_bytes(lookup_df) <= max_broadcast_bytes:
        return rows.join(broadcast(lookup_df), keys, how)
    key_hash = xxhash64(*keys)
    hot_key_hashes = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = key_hash.isin(hot_key_hashes)
    hot_joined_df = rows.where(is_hot).join(
        broadcast(lookup_df.where(is_hot)), keys, how
    )
    return (
        rows.where(~is_hot)
        .join(lookup_df.hint("merge"), keys, how)
        .unionByName(hot_joined_df)
    )


def _estimate_size_bytes(flat_df: DataFrame) -> int:
    string_sizes = [
        zeroifnull(octet_length(name))
        for name, dtype in flat_df.dtypes
        if dtype == "string"
    ]
    row_bytes = reduce(add, string_sizes, lit(8 * (len(flat_df.columns) + 1)))
    return flat_df.agg(F.sum(row_bytes)).first()[0] or 0


def reduce_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    reduction: Callable[[DataFrame], DataFrame],
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Reduce to one row per key, scaling the partition count with the input to bound task size.

    ``reduction`` must accept its own output as input. Rows are counted eagerly; pass ``sized_by``
    to count a DataFrame that is cheaper to read or also includes the other side of a later join.
    Skewed keys are pre-aggregated on the map side, so they cannot overload a single task.
    """
    bucket = pmod(xxhash64(*keys), lit(_KEY_BUCKETS))
    bucket_counts = dict(
        (rows if sized_by is None else sized_by).groupBy(bucket).count().collect()
    )
    total_rows = sum(bucket_counts.values())
    if total_rows <= ROWS_PER_TASK:
        return reduction(rows)
    skew_threshold = total_rows / _KEY_BUCKETS + ROWS_PER_TASK / 10
    if skewed_buckets := [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > skew_threshold
    ]:
        is_skewed = bucket.isin(skewed_buckets)
        rows = rows.where(~is_skewed).unionByName(reduction(rows.where(is_skewed)))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return reduction(
        rows.repartition(max(parallelism, math.ceil(total_rows / ROWS_PER_TASK)), *keys)
    )


def sort_salted(rows: DataFrame, *order: str) -> DataFrame:
    """Sort rows, salting with the source partition ID to spread equal sort keys across tasks."""
    return rows.orderBy(*order, spark_partition_id())


def replicate_rows(df: DataFrame, count_col: str, *, together: Column) -> DataFrame:
    """Replicate each row ``count_col`` times, co-locating rows with the same ``together`` value.

    Rows with very large counts are the exception: their copies are spread across tasks in chunks.
    """
    num_copies = col(count_col)
    value_cols = [name for name in df.columns if name != count_col]
    chunk_offsets = sequence(lit(0), num_copies - 1, lit(_COPIES_PER_CHUNK))
    chunk_size = least(num_copies - col("_start"), lit(_COPIES_PER_CHUNK)).cast("int")
    return (
        df.where(num_copies > 0)
        .withColumn("_start", explode(chunk_offsets))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, together, "_start"
        )
        .select(*value_cols, explode(array_repeat(lit(True), chunk_size)))
        .select(*value_cols)
    )
