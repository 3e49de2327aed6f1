"""Order-dependent operators for sequences that are too large for a single task.

A window over a whole series or venue sends all its rows to one task. These operators split each
sequence into time slices, six hours by default, and apply the window per slice. Only one or two
rows per slice are then shuffled together to resolve the slice boundaries. The results match those
of an unsliced window.

Column names that start with an underscore, such as ``_slice`` and ``_value``, are used internally.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from carrylens.functions.clock import HOUR, steps_since_unix_epoch
from carrylens.operators.frames import union_by_name

SLICE_DURATION = 6 * HOUR

# An aggregate function that can also be applied to its own partial results: sum, min or max.
type Fold = Callable[[str], Column]


def get_slice_index(time_col: Column | str, span: timedelta = SLICE_DURATION) -> Column:
    """Return the index of the time slice that contains the timestamp."""
    return steps_since_unix_epoch(time_col, span)


def explode_slices(
    start: Column | str, end: Column | str, span: timedelta = SLICE_DURATION
) -> Column:
    """Explode a short time range into the indexes of the slices it overlaps, one per row.

    Logic with a fixed lookback or lookahead then needs no boundary merge, because the few rows
    near a boundary are replicated into both slices.
    """
    return explode(sequence(get_slice_index(start, span), get_slice_index(end, span)))


def _cumulative_window(window: WindowSpec, *, inclusive: bool = True) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str] = (),
    *,
    span: timedelta = SLICE_DURATION,
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the adjacent rows' time and values, per key.

    ``time_col`` must be unique within a key. ``previous`` is null on a key's first row, and
    ``next`` is null on its last.
    """
    row_struct = struct(time_col, *value_cols)
    slice_window = Window.partitionBy(get_slice_index(time_col, span), *keys).orderBy(
        time_col
    )
    neighbours_df = df.withColumns(
        {
            "previous": lag(row_struct).over(slice_window),
            "next": lead(row_struct).over(slice_window),
        }
    )

    is_boundary = col("previous").isNull() | col("next").isNull()
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    boundary_df = neighbours_df.where(is_boundary).withColumns(
        {
            "previous": coalesce("previous", lag(row_struct).over(key_window)),
            "next": coalesce("next", lead(row_struct).over(key_window)),
        }
    )
    return neighbours_df.where(~is_boundary).unionByName(boundary_df)


def _compute_slice_prefixes(
    df: DataFrame, keys: Sequence[str], agg_func: Fold
) -> DataFrame:
    """Return one row per key and slice, with ``_value`` aggregated over all earlier slices."""
    preceding_window = _cumulative_window(
        Window.partitionBy(*keys).orderBy("_slice"), inclusive=False
    )
    totals_df = df.groupBy("_slice", *keys).agg(agg_func("_value").alias("_total"))
    return totals_df.select(
        "_slice", *keys, agg_func("_total").over(preceding_window).alias("_value")
    )


def with_running_aggregate(
    df: DataFrame,
    name: str,
    agg_func: Fold,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add column ``name`` with the running aggregate of ``value`` for each key.

    The current row is excluded if ``inclusive`` is False. ``slice_by`` assigns each row to a
    slice and must be non-decreasing along ``order``.
    """
    sliced_df = df.withColumns(
        {"_slice": slice_by, "_value": value, "_is_row": lit(True)}
    )
    prefix_first_window = Window.partitionBy("_slice", *keys).orderBy(
        asc_nulls_first("_is_row"), *order
    )
    return (
        union_by_name([sliced_df, _compute_slice_prefixes(sliced_df, keys, agg_func)])
        .withColumn(
            name,
            agg_func("_value").over(
                _cumulative_window(prefix_first_window, inclusive=inclusive)
            ),
        )
        .where("_is_row")
        .select(*df.columns, name)
    )


def join_asof(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    *,
    span: timedelta = SLICE_DURATION,
) -> DataFrame:
    """As-of join each row to the latest event with the same key and a strictly earlier time.

    Rows with no earlier event are dropped. Every event is also emitted once on its own, with null
    in the non-key columns of ``df``, so that unmatched events are preserved.
    """
    payload_cols = [
        name for name in events_df.columns if name not in (*keys, event_time_col)
    ]
    sliced_events_df = events_df.select(
        *keys,
        get_slice_index(event_time_col, span).alias("_slice"),
        col(event_time_col).alias("_time"),
        struct(event_time_col, *payload_cols).alias("_value"),
    )
    sliced_df = df.withColumns(
        {"_slice": get_slice_index(time_col, span), "_time": col(time_col)}
    )
    prefixes_df = _compute_slice_prefixes(
        union_by_name([sliced_events_df, sliced_df.select("_slice", *keys).distinct()]),
        keys,
        F.max,
    )

    slice_window = Window.partitionBy("_slice", *keys).orderBy(
        asc_nulls_first("_time"), isnotnull("_value")
    )
    return (
        union_by_name([sliced_df, sliced_events_df, prefixes_df])
        .withColumn(
            "_event",
            last("_value", ignorenulls=True).over(_cumulative_window(slice_window)),
        )
        .where(isnotnull("_time") & isnotnull("_event"))
        .select(*df.columns, "_event.*")
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
    *,
    maxima: Mapping[str, Column] | None = None,
    wanted_state: Column | None = None,
    min_ticks: int = 1,
    span: timedelta = SLICE_DURATION,
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with the same state (gaps and islands).

    ``time_col`` must be unique within a key. Each run has the key and state columns, ``start_ts``,
    ``end_ts``, its row count as ``ticks``, and the maximum of each expression in ``maxima``. Runs
    that fail ``wanted_state`` or are shorter than ``min_ticks`` are dropped as early as possible.
    """
    maxima = maxima or {}
    state_filter = lit(True) if wanted_state is None else wanted_state
    has_min_ticks = col("ticks") >= min_ticks
    is_boundary = col("_opens_slice") | col("_closes_slice")
    current_state = struct(*state_cols)

    slice_window = Window.partitionBy("_slice", *keys).orderBy(time_col)
    prev_state = col("_before")
    next_state = col("_after")
    is_singleton = ~current_state.eqNullSafe(prev_state) & ~current_state.eqNullSafe(
        next_state
    )
    partial_runs_df = (
        df.withColumn("_slice", get_slice_index(time_col, span))
        .withColumns(
            {
                "_before": lag(current_state).over(slice_window),
                "_after": lead(current_state).over(slice_window),
            }
        )
        .withColumns(
            {"_opens_slice": prev_state.isNull(), "_closes_slice": next_state.isNull()}
        )
        .where(
            is_boundary
            | (state_filter & ~is_singleton if min_ticks > 1 else state_filter)
        )
        .withColumn(
            "_piece",
            count_if(~current_state.eqNullSafe(prev_state)).over(
                _cumulative_window(slice_window)
            ),
        )
        .groupBy("_slice", *keys, "_piece", *state_cols)
        .agg(
            F.min(time_col).alias("start_ts"),
            F.max(time_col).alias("end_ts"),
            count("*").alias("ticks"),
            bool_or("_opens_slice").alias("_opens_slice"),
            bool_or("_closes_slice").alias("_closes_slice"),
            *[F.max(value).alias(name) for name, value in maxima.items()],
        )
    )

    # Partial runs at a slice boundary share one window partition per key (null _lane) so they can
    # be merged. The others stay partitioned by slice.
    merge_window = Window.partitionBy("_lane", *keys).orderBy("start_ts")
    continues_run = col("_opens_slice") & current_state.eqNullSafe(
        lag(current_state).over(merge_window)
    )
    return (
        partial_runs_df.where(is_boundary | has_min_ticks)
        .withColumn("_lane", when(~is_boundary, col("_slice")))
        .withColumn("_starts", ~continues_run)
        .withColumn("_run", count_if("_starts").over(_cumulative_window(merge_window)))
        .groupBy("_lane", *keys, "_run", *state_cols)
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("ticks").alias("ticks"),
            *[F.max(name).alias(name) for name in maxima],
        )
        .where(state_filter & has_min_ticks)
        .drop("_lane", "_run")
    )
