"""Data quality checks for quotes that look like opportunities but are more likely data errors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    min_by,
    size,
    sort_array,
    struct,
)

from carrylens.config import EXTREME_APY
from carrylens.functions.carry import has_valid_next_payout
from carrylens.functions.clock import DAY, seconds_between
from carrylens.functions.numbers import is_finite, is_valid_price, median_of_sorted
from carrylens.operators.sequences import find_consecutive_runs, with_neighbours
from carrylens.operators.series import (
    get_hourly_prices,
    get_max_per_tick,
    get_apy_readings,
)
from carrylens.schema import SERIES_KEY

MIN_VENUES_FOR_CONSENSUS = 3


def single_tick_spikes(
    funding: DataFrame, *, abs_apy: float = EXTREME_APY
) -> DataFrame:
    """Find extreme APY readings between two normal ones, which the persistence rule should reject."""
    readings = with_neighbours(
        get_apy_readings(funding), SERIES_KEY, "ts_utc", ["apy_norm"]
    )
    return readings.where(
        (F.abs("apy_norm") >= abs_apy)
        & (F.abs("previous.apy_norm") < abs_apy)
        & (F.abs("next.apy_norm") < abs_apy)
    ).select(
        *SERIES_KEY,
        "ts_utc",
        "apy_norm",
        col("previous.apy_norm").alias("previous_apy"),
        col("next.apy_norm").alias("next_apy"),
        seconds_between("previous.ts_utc", "next.ts_utc").alias("span_s"),
    )


def frozen_quotes(
    funding: DataFrame, *, min_ticks: int = 3, min_minutes: float = 60
) -> DataFrame:
    """Find long runs with an unchanged rate and mark price, where stale data appears fresh.

    Rows without a finite rate or a valid price are skipped and do not end a run.
    """
    quote_cols = ["funding_rate", "mark_price"]
    valid_rows = funding.where(is_finite("funding_rate") & is_valid_price("mark_price"))
    quotes = get_max_per_tick(valid_rows, struct(*quote_cols), "quote").select(
        *SERIES_KEY, "ts_utc", "quote.*"
    )
    return (
        find_consecutive_runs(
            quotes, SERIES_KEY, "ts_utc", quote_cols, min_ticks=min_ticks
        )
        .where(seconds_between("start_ts", "end_ts") >= min_minutes * 60)
        .select(*SERIES_KEY, "start_ts", "end_ts", "ticks", *quote_cols)
    )


def interval_periods(funding: DataFrame) -> DataFrame:
    """Build each series' funding interval history as validity periods with no gaps or overlaps.

    ``valid_to`` is exclusive, and null for the current period.
    """
    ticks = get_max_per_tick(funding, col("funding_interval_h"), "funding_interval_h")
    periods = find_consecutive_runs(ticks, SERIES_KEY, "ts_utc", ["funding_interval_h"])
    return with_neighbours(
        periods, SERIES_KEY, "start_ts", ["funding_interval_h"]
    ).select(
        *SERIES_KEY,
        col("start_ts").alias("valid_from"),
        col("next.start_ts").alias("valid_to"),
        "funding_interval_h",
        col("previous.funding_interval_h").alias("previous_interval_h"),
        "ticks",
    )


def _compute_mode_per_series(
    df: DataFrame, value_col: str, count_col: str
) -> DataFrame:
    """Return the mode of ``value_col`` (smallest value on ties) and the row count per series."""
    value_counts = df.groupBy(*SERIES_KEY, value_col).count()
    return value_counts.groupBy(*SERIES_KEY).agg(
        min_by(value_col, struct(-col("count"), value_col)).alias(value_col),
        F.sum("count").alias(count_col),
    )


def payout_spacing_audit(funding: DataFrame) -> DataFrame:
    """Compare each series' modal stored interval with the modal spacing of its announced payouts.

    On a mismatch, the stored APYs are incorrect and should be multiplied by ``apy_factor``.
    """
    rows_with_payout = funding.where(has_valid_next_payout())
    payouts = rows_with_payout.select(*SERIES_KEY, "next_funding_ts").distinct()
    spacing_h = seconds_between("previous.next_funding_ts", "next_funding_ts") / 3600
    spacings = (
        with_neighbours(payouts, SERIES_KEY, "next_funding_ts", span=DAY)
        .where(col("previous").isNotNull())
        .select(*SERIES_KEY, spacing_h.alias("observed_interval_h"))
    )
    observed = col("observed_interval_h")
    stored = col("funding_interval_h")
    return (
        _compute_mode_per_series(spacings, "observed_interval_h", "spacings")
        .join(
            _compute_mode_per_series(rows_with_payout, "funding_interval_h", "rows"),
            list(SERIES_KEY),
        )
        .select(
            *SERIES_KEY,
            (col("spacings") + 1).alias("payouts"),
            observed,
            stored.alias("stored_interval_h"),
            (stored != observed).alias("mismatch"),
            (stored / observed).alias("apy_factor"),
        )
    )


def mark_price_mismatches(
    funding: DataFrame, *, min_ratio: float = 0.95, max_ratio: float = 1.05
) -> DataFrame:
    """Find series whose hourly price deviates from the cross-venue median for the same symbol.

    Two legs only hedge each other if they are the same asset, which a matching symbol does not
    guarantee.
    """
    symbol_hour_window = Window.partitionBy("hour_start", "symbol_canonical")
    ratios = (
        get_hourly_prices(funding)
        .withColumn(
            "prices", sort_array(collect_list("price").over(symbol_hour_window))
        )
        .where(size("prices") >= MIN_VENUES_FOR_CONSENSUS)
        .withColumn("ratio", col("price") / median_of_sorted(col("prices")))
    )
    return (
        ratios.groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("hours_compared"),
            count_if(~col("ratio").between(min_ratio, max_ratio)).alias("hours_off"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
        )
        .where(col("hours_off") > 0)
    )
