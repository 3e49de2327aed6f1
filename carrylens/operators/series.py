"""Operators that reduce funding rows to one value per series and tick, hour or recency window.

The history contains duplicate ticks, conflicting rows with the same timestamp and non-finite
values. Every reduction here resolves them deterministically, so results do not depend on row
order, and reduces on the map side first, so duplicates cannot overload a single task.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from carrylens.config import MAX_AGE_MIN
from carrylens.functions.clock import (
    HOUR,
    MINUTE,
    floor_timestamp,
    from_micros,
    resolve_now,
    shift_timestamp,
)
from carrylens.functions.numbers import finite_or_null, is_finite, is_valid_price
from carrylens.schema import DOUBLE_COLUMNS, FUNDING_SCHEMA, QUOTE_COLUMNS, SERIES_KEY
from carrylens.sources.days import DAY_PARTITION_SCHEMA, partition_day


def newest_tick(rows: DataFrame, time_col: str = "ts_utc") -> datetime | None:
    """Return the latest timestamp, or None if there are no rows.

    The value is collected to the driver, so that filters on it are pushed down to the Parquet scan.
    """
    micros = rows.agg(F.max(unix_micros(time_col))).first()[0]
    return None if micros is None else from_micros(micros)


def filter_fresh(
    funding: DataFrame, now: datetime | None = None, max_age_min: float = MAX_AGE_MIN
) -> DataFrame:
    """Keep rows at most ``max_age_min`` minutes old, dropping inactive venues and delisted symbols.

    With an explicit ``now``, later rows are also excluded to prevent look-ahead in replays. With
    the wall clock they are kept, since a collector's clock may run ahead. If the history is
    partitioned by day, older partitions are pruned.
    """
    as_of = resolve_now(now)
    cutoff = as_of - max_age_min * MINUTE
    recent_df = funding.where(col("ts_utc") >= cutoff)
    if now is not None:
        recent_df = recent_df.where(col("ts_utc") <= as_of)
    if set(DAY_PARTITION_SCHEMA.names) <= set(funding.columns):
        recent_df = recent_df.where(
            partition_day() >= lit(cutoff.date().isoformat()).cast("date")
        )
    return recent_df


def nullify_non_finite(funding: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the twelve funding columns, with NaN and infinity replaced by null, plus ``keep``."""
    return funding.select(
        *[
            finite_or_null(name).alias(name) if name in DOUBLE_COLUMNS else name
            for name in FUNDING_SCHEMA.names
        ],
        *keep,
    )


def filter_finite_apy(funding: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep rows with a finite APY and replace their other non-finite values with null."""
    return nullify_non_finite(funding.where(is_finite("apy_norm")), keep)


def get_latest_n_rows(
    rows: DataFrame, n: int, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the latest ``n`` rows per key, including duplicates, ranked from 1 as ``recency``."""
    tiebreak_cols = [name for name in QUOTE_COLUMNS if name in rows.columns]
    recency_window = Window.partitionBy(*keys).orderBy(
        *map(desc, ["ts_utc", *tiebreak_cols])
    )
    ranked_df = rows.withColumn("recency", row_number().over(recency_window))
    return ranked_df.where(col("recency") <= n)


def newest_rows(rows: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the latest row for each key."""
    return get_latest_n_rows(rows, 1, keys).drop("recency")


def get_max_per_tick(funding: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Return the maximum non-null ``value`` per series and timestamp."""
    max_df = funding.groupBy("ts_utc", *SERIES_KEY).agg(F.max(value).alias(output_col))
    # Filter after aggregating, so all consumers have the same aggregate and can reuse its shuffle.
    return max_df.where(col(output_col).isNotNull())


def get_apy_readings(funding: DataFrame) -> DataFrame:
    """Return one reading per series and timestamp: the maximum finite ``apy_norm``."""
    return get_max_per_tick(funding, finite_or_null("apy_norm"), "apy_norm")


def get_latest_per_hour(
    funding: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Return the latest non-null ``value`` per series and UTC hour, taking the maximum on ties.

    The result has at most 8,784 rows per series a year, regardless of tick rate, so downstream
    windows can safely partition by series. A symbol has at most one row per venue and hour.
    """
    values_df = funding.select(
        floor_timestamp("ts_utc", HOUR).alias("hour_start"),
        *SERIES_KEY,
        "ts_utc",
        value.alias(output_col),
    ).where(col(output_col).isNotNull())
    return values_df.groupBy("hour_start", *SERIES_KEY).agg(
        F.max(struct("ts_utc", output_col))[output_col].alias(output_col)
    )


def get_hourly_closes(funding: DataFrame) -> DataFrame:
    """Return the last finite APY (the close) per series and hour, for comparing across venues."""
    return get_latest_per_hour(funding, finite_or_null("apy_norm"), "apy_close")


def get_hourly_prices(funding: DataFrame) -> DataFrame:
    """Return the last valid mark price per series and hour."""
    return get_latest_per_hour(
        funding, when(is_valid_price("mark_price"), col("mark_price")), "price"
    )


def hourly_series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by hour, ascending."""
    return Window.partitionBy("symbol_canonical", "exchange").orderBy("hour_start")


def lag_one_hour(value_col: str) -> Column:
    """Return the series' ``value_col`` for the previous hour, or null if that hour is missing."""
    is_adjacent = lag("hour_start").over(hourly_series_window()) == shift_timestamp(
        "hour_start", -HOUR
    )
    return when(is_adjacent, lag(value_col).over(hourly_series_window()))


def lead_one_hour(value_col: str) -> Column:
    """Return the series' ``value_col`` for the next hour, or null if that hour is missing."""
    is_adjacent = lead("hour_start").over(hourly_series_window()) == shift_timestamp(
        "hour_start", HOUR
    )
    return when(is_adjacent, lead(value_col).over(hourly_series_window()))
