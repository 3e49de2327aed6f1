"""Health reports over a directory of input tables, as of the latest tick with default settings."""

from pyspark.sql import DataFrame, SparkSession

from carrylens.health import collectors, quotes
from carrylens.sources.inputs import Inputs, read_funding


def freshness_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the row count, symbol count and lag per venue."""
    inputs = Inputs(spark, tables_dir)
    return collectors.freshness_by_exchange(
        inputs.read("funding"), now=inputs.newest_tick()
    )


def stale_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report stale series and their likely cause: a delisting or a venue outage."""
    inputs = Inputs(spark, tables_dir)
    return collectors.stale_series(inputs.read("funding"), now=inputs.newest_tick())


def venue_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report venue outages longer than five minutes."""
    inputs = Inputs(spark, tables_dir)
    return collectors.venue_outages(inputs.read("funding"), now=inputs.newest_tick())


def tick_gap_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the distribution of gaps between ticks per venue."""
    return collectors.tick_gap_distribution(read_funding(spark, tables_dir))


def max_age_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report hourly freshness counts for six candidate maximum ages."""
    return collectors.max_age_sweep(read_funding(spark, tables_dir))


def late_poll_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report late, out-of-order and redelivered polls per venue and hour."""
    return collectors.late_poll_audit(Inputs(spark, tables_dir).read("polls"))


def single_tick_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report extreme APY readings that lasted a single tick."""
    return quotes.single_tick_spikes(read_funding(spark, tables_dir))


def frozen_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report quotes that were unchanged for at least an hour."""
    return quotes.frozen_quotes(read_funding(spark, tables_dir))


def interval_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the funding interval history of each series."""
    return quotes.interval_periods(read_funding(spark, tables_dir))


def payout_spacing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each series' payout spacing matches its stored funding interval."""
    return quotes.payout_spacing_audit(read_funding(spark, tables_dir))


def mark_price_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report series whose price deviates from the cross-venue median by more than 5%."""
    return quotes.mark_price_mismatches(read_funding(spark, tables_dir))
