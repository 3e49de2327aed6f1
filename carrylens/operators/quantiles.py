"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task's memory, so it is used
only when all groups are known to be small. For larger groups, a quantile sketch finds a narrow
bracket guaranteed to contain each quantile. Values outside the brackets are clamped to a bracket
bound, which preserves ranks within the brackets and lets those values aggregate into a few counts
before the shuffle. The remaining values are ranked in slices.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    percentile,
    percentile_approx,
    when,
    width_bucket,
    zeroifnull,
)

from carrylens.operators.frames import materialize
from carrylens.operators.sequences import with_running_aggregate

MAX_VALUES_IN_MEMORY = 250_000

_SKETCH_ACCURACY = 2_000

# The sketch's relative rank error is at most 1 / accuracy. The remaining margin covers the two
# values used for interpolation, provided the group has at least ``accuracy`` values.
_BRACKET_MARGIN = 4 / _SKETCH_ACCURACY

_SLICES_PER_BRACKET = 4_096


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *,
    count_as: str = "count",
    also: Sequence[Column] = (),
    at_most: int | None = None,
    max_values_in_memory: int = MAX_VALUES_IN_MEMORY,
) -> DataFrame:
    """Compute the count, the extra aggregates in ``also`` and the named quantiles per group.

    Quantile p is linearly interpolated at position p * (n - 1) of the n sorted values. Rows with a
    null value are ignored; keys must not be null. Group sizes are computed eagerly unless
    ``at_most``, a known upper bound on group size, is within ``max_values_in_memory``.
    """
    df = df.where(col(value_col).isNotNull())
    base_aggs = [count("*").alias(count_as), *also]
    if at_most is None or at_most > max_values_in_memory:
        bounds = _approx_bracket_bounds(value_col, list(quantiles.values()))
        group_stats = materialize(
            df.groupBy(*keys).agg(*base_aggs, bounds.alias("_edges"))
        )
        if not group_stats.where(col(count_as) > max_values_in_memory).isEmpty():
            group_bounds = group_stats.select(
                *keys, col(count_as).alias("_size"), "_edges"
            )
            quantile_values = _select_in_brackets(
                df.select(*keys, value_col), group_bounds, keys, value_col, quantiles
            )
            return group_stats.drop("_edges").join(quantile_values, list(keys))
    quantile_values = percentile(value_col, [float(p) for p in quantiles.values()])
    return df.groupBy(*keys).agg(
        *base_aggs,
        *[quantile_values[i].alias(name) for i, name in enumerate(quantiles)],
    )


def _approx_bracket_bounds(value_col: str, probabilities: Sequence[float]) -> Column:
    """Build an aggregate returning a flat array of each quantile's lower and upper bound."""
    ranks = [
        min(max(p + offset, 0.0), 1.0)
        for p in probabilities
        for offset in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    approx_bounds = percentile_approx(value_col, ranks, _SKETCH_ACCURACY)
    full_range = array(*[F.min(value_col), F.max(value_col)] * len(probabilities))
    return when(count("*") >= _SKETCH_ACCURACY, approx_bounds).otherwise(full_range)


def _select_in_brackets(
    df: DataFrame,
    group_bounds: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    bounds = col("_edges")
    brackets = [(bounds[2 * i], bounds[2 * i + 1]) for i in range(len(quantiles))]
    clamped_value = greatest(
        array_min(bounds),
        *[
            when(col(value_col) >= low, least(value_col, high))
            for low, high in brackets
        ],
    )
    bucket_ids = [
        zeroifnull(width_bucket("_moved", low, high, _SLICES_PER_BRACKET))
        for low, high in brackets
    ]
    value_counts = (
        df.join(group_bounds, list(keys))
        .withColumn("_moved", clamped_value)
        .groupBy(*keys, "_size", reduce(add, bucket_ids).alias("_place"), "_moved")
        .agg(count("*").alias("_copies"))
    )
    window_kwargs = {"keys": keys, "order": ["_moved"], "slice_by": col("_place")}
    cumulative_counts = with_running_aggregate(
        value_counts, "_through", F.sum, col("_copies"), **window_kwargs
    )

    def interpolate_quantile(p: float) -> Column:
        position = (col("_size") - 1) * float(p)
        lower, upper = (
            F.min(when(col("_through") > rank, col("_moved")))
            for rank in (floor(position), ceil(position))
        )
        interpolated = lower + (upper - lower) * (position - floor(position))
        return when(lower == upper, lower).otherwise(interpolated)

    quantile_aggs = [
        interpolate_quantile(p).alias(name) for name, p in quantiles.items()
    ]
    return cumulative_counts.groupBy(*keys, "_size").agg(*quantile_aggs).drop("_size")
