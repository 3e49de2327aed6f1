"""Radar queries over a directory of input tables, evaluated as of the latest tick.

Queries that accept ``venues`` default to the enabled venues.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from carrylens.config import MAX_AGE_MIN, validate_max_age
from carrylens.functions.clock import MINUTE, from_micros
from carrylens.radar import browse, current, live, sql_api
from carrylens.sources.inputs import Inputs, read_funding

HALF_DAY_MIN = 720

_COST_TABLES = ("venue_fees", "pair_costs")


def _run_at_latest_tick(
    analysis: Callable[..., DataFrame],
    inputs: Inputs,
    max_age_min: float,
    *extra_tables: str,
) -> DataFrame:
    tables = map(inputs.read, ("funding", *extra_tables))
    return analysis(
        *tables, max_age_min=validate_max_age(max_age_min), now=inputs.newest_tick()
    )


def latest_funding(
    spark: SparkSession, tables_dir: str, *, max_age_min: float = MAX_AGE_MIN
) -> DataFrame:
    """Return the latest row for each series that is still reporting."""
    return _run_at_latest_tick(
        current.latest_funding, Inputs(spark, tables_dir), max_age_min
    )


def anomaly_candidates(
    spark: SparkSession, tables_dir: str, *, max_age_min: float = MAX_AGE_MIN
) -> DataFrame:
    """Return liquid series with extreme funding in their last three readings."""
    return _run_at_latest_tick(
        current.anomaly_candidates, Inputs(spark, tables_dir), max_age_min
    )


def cross_exchange_delta(
    spark: SparkSession, tables_dir: str, *, max_age_min: float = MAX_AGE_MIN
) -> DataFrame:
    """Rank symbols by their funding spread across venues."""
    return _run_at_latest_tick(
        current.cross_exchange_delta, Inputs(spark, tables_dir), max_age_min
    )


def breakeven_epochs(
    spark: SparkSession, tables_dir: str, *, max_age_min: float = MAX_AGE_MIN
) -> DataFrame:
    """Return each symbol's widest pair, ranked by epochs to break even on round-trip costs."""
    return _run_at_latest_tick(
        current.breakeven_epochs, Inputs(spark, tables_dir), max_age_min
    )


def breakeven_with_costs(
    spark: SparkSession, tables_dir: str, *, max_age_min: float = MAX_AGE_MIN
) -> DataFrame:
    """Return each symbol's widest pair, ranked using venue-specific fees and basis costs."""
    inputs = Inputs(spark, tables_dir)
    return _run_at_latest_tick(
        current.breakeven_with_costs, inputs, max_age_min, *_COST_TABLES
    )


def all_pairs_breakeven(
    spark: SparkSession, tables_dir: str, *, max_age_min: float = MAX_AGE_MIN
) -> DataFrame:
    """Rank each symbol's positive-yield venue pairs by hours to break even on their own costs."""
    inputs = Inputs(spark, tables_dir)
    return _run_at_latest_tick(
        current.all_pairs_breakeven, inputs, max_age_min, *_COST_TABLES
    )


def liquid_spreads(
    spark: SparkSession, tables_dir: str, *, max_age_min: float = MAX_AGE_MIN
) -> DataFrame:
    """Return each symbol's widest tradable spread, based on stored history."""
    return _run_at_latest_tick(
        current.liquid_spreads, Inputs(spark, tables_dir), max_age_min
    )


def spread_gate_attrition(
    spark: SparkSession, tables_dir: str, *, max_age_min: float = MAX_AGE_MIN
) -> DataFrame:
    """Report which filters exclude each venue's series from the spreads."""
    return _run_at_latest_tick(
        current.spread_gate_attrition, Inputs(spark, tables_dir), max_age_min
    )


def sql_anomalous_pairs(
    spark: SparkSession, tables_dir: str, *, max_age_min: float = HALF_DAY_MIN
) -> DataFrame:
    """Query the SQL table functions for pairs with an anomalous leg (default lookback: 12h)."""
    inputs = Inputs(spark, tables_dir)
    sql_api.register_sql(inputs.read("funding"), now=inputs.newest_tick())
    return sql_api.anomalous_pairs(spark, max_age_min=validate_max_age(max_age_min))


def symbol_history(
    spark: SparkSession,
    tables_dir: str,
    *,
    symbol: str | None = None,
    venues: Sequence[str] | None = None,
) -> DataFrame:
    """Return a symbol's full history on the given venues. Defaults to the most frequent symbol."""
    inputs = Inputs(spark, tables_dir)
    funding = inputs.read("funding")
    selected_symbol = (
        browse.get_most_frequent_symbol(funding) if symbol is None else symbol
    )
    return browse.symbol_history(
        funding, selected_symbol, venues or inputs.enabled_venues()
    )


def venues_with_history(
    spark: SparkSession, tables_dir: str, *, symbol: str | None = None
) -> DataFrame:
    """Return which venues have reported each symbol and when, optionally for a single symbol."""
    return browse.venues_with_history(read_funding(spark, tables_dir), symbol)


def live_snapshot(
    spark: SparkSession, tables_dir: str, *, venues: Sequence[str] | None = None
) -> DataFrame:
    """Return the canonical rows for each venue's latest tick."""
    inputs = Inputs(spark, tables_dir)
    return live.live_snapshot(inputs.feeds(), venues or inputs.enabled_venues())


def live_spread_board(
    spark: SparkSession, tables_dir: str, *, venues: Sequence[str] | None = None
) -> DataFrame:
    """Return each symbol's widest tradable spread in the live snapshot, as a percentage."""
    return live.spread_board(live_snapshot(spark, tables_dir, venues=venues))


def snapshot_summary(
    spark: SparkSession, tables_dir: str, *, venues: Sequence[str] | None = None
) -> DataFrame:
    """Return the live snapshot's size and age as of the first whole minute after the last poll."""
    inputs = Inputs(spark, tables_dir)
    feeds = inputs.feeds()
    ticks = live.get_current_ticks(feeds, venues or inputs.enabled_venues())
    last_poll = from_micros(1000 * max(ticks.values(), default=0))
    now = last_poll.replace(second=0, microsecond=0) + MINUTE
    return live.snapshot_summary(live.build_snapshot_at(feeds, ticks), now=now)


def symbol_universe(
    spark: SparkSession, tables_dir: str, *, venues: Sequence[str] | None = None
) -> DataFrame:
    """Return the live symbols, flagging those with stored history."""
    snapshot = live_snapshot(spark, tables_dir, venues=venues)
    return live.symbol_universe(snapshot, read_funding(spark, tables_dir))
