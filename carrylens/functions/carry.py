"""Funding calculations: annualized rates, pair yield and basis."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, signum, try_divide, when

from carrylens.functions.clock import HOUR, shift_timestamp
from carrylens.functions.intervals import INTERVAL_HOURS
from carrylens.functions.numbers import (
    as_column,
    finite_or_null,
    is_valid_price,
    null_if_zero,
)

HOURS_PER_YEAR = 8760.0
BASIS_POINTS = 10_000
MAX_FUNDING_INTERVAL = max(INTERVAL_HOURS) * HOUR


def annualize_rate(rate: Column | str, interval_h: Column | str) -> Column:
    """Annualize a per-epoch rate so that venues with different intervals are comparable."""
    return as_column(rate) * try_divide(lit(HOURS_PER_YEAR), interval_h)


def binding_interval(short: Column, long: Column) -> Column:
    """Return the pair's accrual period in hours: the shorter of its legs' funding intervals."""
    return least(short.funding_interval_h, long.funding_interval_h)


def epoch_yield(short: Column, long: Column) -> Column:
    """Return the pair's yield per binding interval, as a fraction of notional."""

    def hourly_rate(leg: Column) -> Column:
        return try_divide(leg.funding_rate, leg.funding_interval_h)

    return (hourly_rate(short) - hourly_rate(long)) * binding_interval(short, long)


def extreme_apy_direction(apy: Column | str, abs_apy: float) -> Column:
    """Return the sign of the APY (1 or -1) if its magnitude is at least ``abs_apy``, else 0."""
    return when(F.abs(apy) >= abs_apy, signum(apy).cast("int")).otherwise(0)


def has_valid_next_payout() -> Column:
    """Check that ``next_funding_ts`` is after ``ts_utc``, by at most ``MAX_FUNDING_INTERVAL``."""
    payout = col("next_funding_ts")
    return (payout > col("ts_utc")) & (
        payout <= shift_timestamp("ts_utc", MAX_FUNDING_INTERVAL)
    )


def basis_bps(mark: Column | str, index: Column | str) -> Column:
    """Return the premium of mark over index in basis points, or null if either price is invalid."""
    mark, index = as_column(mark), as_column(index)
    premium = try_divide(mark - index, index)
    return when(is_valid_price(mark) & is_valid_price(index), premium * BASIS_POINTS)


def open_interest_usd(
    value: Column | str, amount: Column | str, mark: Column | str
) -> Column:
    """Return the reported USD value (even 0), falling back to base amount times a non-zero mark."""
    return coalesce(
        finite_or_null(value),
        finite_or_null(amount) * null_if_zero(finite_or_null(mark)),
    )
