"""Mergeable quantile sketches stored as DataFrame rows.

A sketch counts values in buckets whose bounds grow geometrically (DDSketch; Masson, Rim and Lee,
2019). Merging sums the counts, so results are independent of partitioning, and sketches from
different corpora or days can be stored and combined later.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, log, when

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the count ``n`` per group and ``bucket``. Values must be finite and non-negative."""
    bucket = coalesce(
        ceil(log(value_column) / math.log(_BUCKET_GROWTH)), lit(_ZERO_BUCKET)
    )
    non_null_df = df.where(col(value_column).isNotNull())
    return non_null_df.groupBy(*keys, bucket.alias("bucket")).agg(count("*").alias("n"))


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. The result is identical to sketching the combined values."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each sketch's count ``n`` and named quantiles, accurate to within ``RELATIVE_ERROR``.

    Each window partition holds one sketch's buckets, a few thousand rows at most.
    """
    sketch_window = Window.partitionBy(*keys)
    cdf = F.sum("n").over(sketch_window.orderBy("bucket")) / F.sum("n").over(
        sketch_window
    )
    bucket_value = F.pow(lit(_BUCKET_GROWTH), "bucket") * (2 / (_BUCKET_GROWTH + 1))
    quantiles = [
        F.min(when(col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    cdf_df = sketches_df.withColumn("reached", cdf)
    return cdf_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantiles)
