"""Operators for pairing venues that quote the same symbol and computing pair yields and costs."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from carrylens.config import TradingCosts, SpreadThresholds
from carrylens.functions.carry import BASIS_POINTS, binding_interval, epoch_yield
from carrylens.schema import SERIES_KEY

# Columns required to select and price a leg.
LEG_COLUMNS = ("ts_utc", *SERIES_KEY, "funding_rate", "funding_interval_h", "apy_norm")

VENUE_PAIR = ("short_venue", "long_venue")


def select_widest_pairs(
    legs: DataFrame,
    keys: Sequence[str],
    apy: str = "apy_norm",
    ties: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Select the highest-APY (``short``) and lowest-APY (``long``) leg per group of two or more.

    Both are structs of the leg's non-key columns. On either side, APY ties are broken by venue
    ascending, then by the ``ties`` columns descending. Both legs and any extra aggregates in
    ``also`` are computed in a single aggregation.
    """
    leg = struct(*[name for name in legs.columns if name not in keys])
    tiebreakers = [coalesce(-col(name).cast("double"), lit(math.inf)) for name in ties]
    return (
        legs.groupBy(*keys)
        .agg(
            min_by(leg, struct(-col(apy), "exchange", *tiebreakers)).alias("short"),
            min_by(leg, struct(apy, "exchange", *tiebreakers)).alias("long"),
            count("*").alias("legs"),
            *also,
        )
        .where(col("legs") >= 2)
        .drop("legs")
    )


def build_liquidity_checks(thresholds: SpreadThresholds) -> dict[str, Column]:
    """Build one predicate per leg threshold. An enabled check is null if its input is null."""
    minimums = {
        "volume": (col("volume_24h_usd"), thresholds.min_volume_usd),
        "open_interest": (col("open_interest_usd"), thresholds.min_open_interest_usd),
        "apy": (F.abs("apy_norm"), thresholds.min_abs_apy),
    }
    return {
        name: value >= minimum if minimum > 0 else lit(True)
        for name, (value, minimum) in minimums.items()
    }


def is_liquid_leg(thresholds: SpreadThresholds) -> Column:
    """Check that a row meets every enabled leg threshold. Null values never meet a threshold."""
    return reduce(and_, build_liquidity_checks(thresholds).values())


def compute_liquid_spreads(
    legs: DataFrame,
    thresholds: SpreadThresholds,
    within: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Compute the widest spread between liquid legs, grouped by ``within`` and symbol.

    Legs are filtered before pairing, so an illiquid outlier never hides a tradable spread.
    """
    short, long = col("short"), col("long")
    pairs = select_widest_pairs(
        legs.where(is_liquid_leg(thresholds)), [*within, "symbol_canonical"], ties=ties
    )
    spreads = pairs.select(
        *within,
        col("symbol_canonical").alias("symbol"),
        short.exchange.alias("short_venue"),
        long.exchange.alias("long_venue"),
        short.apy_norm.alias("apy_short"),
        long.apy_norm.alias("apy_long"),
        (short.apy_norm - long.apy_norm).alias("delta_apy"),
        short.volume_24h_usd.alias("vol24h_short"),
        long.volume_24h_usd.alias("vol24h_long"),
        short.open_interest_usd.alias("oi_short"),
        long.open_interest_usd.alias("oi_long"),
        short.funding_interval_h.alias("interval_short_h"),
        long.funding_interval_h.alias("interval_long_h"),
    )
    return spreads.where(col("delta_apy") >= thresholds.min_delta_apy)


def compute_pair_yields(pairs: DataFrame, *, keep_others: bool = False) -> DataFrame:
    """Flatten the ``short`` and ``long`` legs into venue, yield and binding interval columns.

    Pairs without a positive yield are dropped, or kept with a null yield if ``keep_others`` is set.
    """
    short, long = col("short"), col("long")
    flattened = pairs.withColumns(
        {
            "short_venue": short.exchange,
            "long_venue": long.exchange,
            "epoch_yield": epoch_yield(short, long),
            "binding_interval_h": binding_interval(short, long),
        }
    ).drop("short", "long")
    has_positive_yield = col("epoch_yield") > 0
    if keep_others:
        return flattened.withColumn(
            "epoch_yield", when(has_positive_yield, col("epoch_yield"))
        )
    return flattened.where(has_positive_yield)


def with_flat_cost_breakeven(pairs: DataFrame, costs: TradingCosts) -> DataFrame:
    """Add ``breakeven_epochs`` for positive-yield pairs using the default round-trip cost."""
    epochs = try_divide(lit(costs.round_trip), "epoch_yield")
    return pairs.withColumn("breakeven_epochs", epochs)


def with_basis_cost(
    pairs: DataFrame, pair_costs: DataFrame, costs: TradingCosts, output_col: str
) -> DataFrame:
    """Add each directed venue pair's basis cost in basis points, falling back to the default."""
    basis_cost_bps = coalesce("basis_cost_bps", lit(float(costs.basis_bps)))
    joined = pairs.join(pair_costs, list(VENUE_PAIR), "left")
    return joined.select(*pairs.columns, basis_cost_bps.alias(output_col))


def with_real_cost_breakeven(
    pairs: DataFrame, venue_fees: DataFrame, pair_costs: DataFrame, costs: TradingCosts
) -> DataFrame:
    """Add the pair-specific ``total_cost`` and ``breakeven_epochs`` for positive-yield pairs.

    Each leg pays its venue's taker fee on entry and exit. A fee or cost of 0 is not treated as
    missing.
    """
    priced_pairs = with_basis_cost(pairs, pair_costs, costs, "basis_bps")
    for side in ("short", "long"):
        fees = venue_fees.select(
            col("exchange").alias(f"{side}_venue"),
            col("taker_fee").alias(f"{side}_fee"),
        )
        priced_pairs = priced_pairs.join(fees, f"{side}_venue", "left")
    default_fee = lit(float(costs.taker_fee))
    total_cost = (
        2 * coalesce("short_fee", default_fee)
        + 2 * coalesce("long_fee", default_fee)
        + col("basis_bps") / BASIS_POINTS
    )
    return priced_pairs.select(
        *pairs.columns,
        total_cost.alias("total_cost"),
        try_divide(total_cost, "epoch_yield").alias("breakeven_epochs"),
    )


def join_across_venues(keys: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Join two named DataFrames on ``keys``, keeping only matches between different venues.

    Each side becomes a struct column named after its keyword. Both must already have one row per
    venue and key. This bounds the join fan-out by the configured number of venues, regardless of
    history length or symbol skew.
    """
    left, right = (
        df.select(*keys, struct(*[c for c in df.columns if c not in keys]).alias(name))
        for name, df in sides.items()
    )
    left_venue, right_venue = (col(name).exchange for name in sides)
    return left.join(right, list(keys)).where(left_venue != right_venue)
