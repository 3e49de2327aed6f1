"""Current market state, computed from the fresh rows of the funding history.

Each query takes ``now``, which defaults to the wall clock, and ``max_age_min``; see
``operators.series.filter_fresh``. Each scans the history once.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from carrylens.config import MAX_AGE_MIN, AnomalyRule, TradingCosts, SpreadThresholds
from carrylens.operators import pairs
from carrylens.operators.series import (
    filter_fresh,
    get_latest_n_rows,
    newest_rows,
    filter_finite_apy,
)
from carrylens.schema import FUNDING_SCHEMA, QUOTE_COLUMNS, SERIES_KEY

SYMBOL_KEY = ["symbol_canonical"]


def latest_funding(
    funding: DataFrame, *, now: datetime | None = None, max_age_min: float = MAX_AGE_MIN
) -> DataFrame:
    """Return the latest fresh row with a finite APY for each series. Stale series are excluded."""
    return newest_rows(filter_finite_apy(filter_fresh(funding, now, max_age_min)))


def find_persistent_anomalies(recent_df: DataFrame, rule: AnomalyRule) -> DataFrame:
    """Return the latest row of each series whose last ``rule.persistence`` rows all meet the rule.

    ``min_abs_apy`` and ``min_volume_24h_usd`` show how close it was to the thresholds. Persistence
    counts rows, including duplicates, and is not reset by a sign change or a time gap.
    """
    latest_quote = when(col("recency") == 1, struct("ts_utc", *QUOTE_COLUMNS))
    series_stats_df = (
        get_latest_n_rows(filter_finite_apy(recent_df), rule.persistence)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(latest_quote).alias("newest"),
            count("*").alias("rows"),
            F.min(F.abs("apy_norm")).alias("min_abs_apy"),
            F.min(coalesce("volume_24h_usd", lit(0.0))).alias("min_volume_24h_usd"),
        )
    )
    return series_stats_df.where(
        (col("rows") == rule.persistence)
        & (col("min_abs_apy") >= rule.abs_apy)
        & (col("min_volume_24h_usd") >= rule.min_volume_usd)
    ).select(*SERIES_KEY, "newest.*", "min_abs_apy", "min_volume_24h_usd")


def anomaly_candidates(
    funding: DataFrame,
    rule: AnomalyRule = AnomalyRule(),
    *,
    now: datetime | None = None,
    max_age_min: float = MAX_AGE_MIN,
) -> DataFrame:
    """Return the latest row of each liquid series with persistently extreme funding.

    Rows are sorted by absolute APY, descending.
    """
    anomalies_df = find_persistent_anomalies(
        filter_fresh(funding, now, max_age_min), rule
    )
    return anomalies_df.select(*FUNDING_SCHEMA.names).orderBy(
        F.abs("apy_norm").desc(), *SERIES_KEY
    )


def _get_current_legs(
    funding: DataFrame, now: datetime | None, max_age_min: float
) -> DataFrame:
    return newest_rows(
        filter_finite_apy(filter_fresh(funding, now, max_age_min)).select(
            *pairs.LEG_COLUMNS
        )
    )


def cross_exchange_delta(
    funding: DataFrame, *, now: datetime | None = None, max_age_min: float = MAX_AGE_MIN
) -> DataFrame:
    """Return the spread between the highest and lowest APY of each symbol on two or more venues."""
    max_leg, min_leg = col("short"), col("long")
    return (
        pairs.select_widest_pairs(
            _get_current_legs(funding, now, max_age_min), SYMBOL_KEY
        )
        .select(
            *SYMBOL_KEY,
            max_leg.exchange.alias("venue_max"),
            min_leg.exchange.alias("venue_min"),
            max_leg.apy_norm.alias("apy_max"),
            min_leg.apy_norm.alias("apy_min"),
            (max_leg.apy_norm - min_leg.apy_norm).alias("delta_apy"),
        )
        .orderBy(desc("delta_apy"), *SYMBOL_KEY)
    )


def breakeven_epochs(
    funding: DataFrame,
    costs: TradingCosts = TradingCosts(),
    *,
    now: datetime | None = None,
    max_age_min: float = MAX_AGE_MIN,
) -> DataFrame:
    """Rank each symbol's widest pair by the funding epochs needed to cover round-trip costs."""
    widest_df = pairs.compute_pair_yields(
        pairs.select_widest_pairs(
            _get_current_legs(funding, now, max_age_min), SYMBOL_KEY
        )
    )
    return pairs.with_flat_cost_breakeven(widest_df, costs).orderBy(
        "breakeven_epochs", *SYMBOL_KEY
    )


def breakeven_with_costs(
    funding: DataFrame,
    venue_fees: DataFrame,
    pair_costs: DataFrame,
    costs: TradingCosts = TradingCosts(),
    *,
    now: datetime | None = None,
    max_age_min: float = MAX_AGE_MIN,
) -> DataFrame:
    """Rank the same pairs as ``breakeven_epochs`` using their actual venue fees and basis cost."""
    widest_df = pairs.compute_pair_yields(
        pairs.select_widest_pairs(
            _get_current_legs(funding, now, max_age_min), SYMBOL_KEY
        )
    )
    breakeven_df = pairs.with_real_cost_breakeven(
        widest_df, venue_fees, pair_costs, costs
    )
    return breakeven_df.orderBy("breakeven_epochs", *SYMBOL_KEY)


def all_pairs_breakeven(
    funding: DataFrame,
    venue_fees: DataFrame,
    pair_costs: DataFrame,
    costs: TradingCosts = TradingCosts(),
    *,
    now: datetime | None = None,
    max_age_min: float = MAX_AGE_MIN,
) -> DataFrame:
    """Rank all positive-yield venue pairs of each symbol by hours to break even.

    A narrower spread between low-cost venues can outrank the widest one. Ranking uses hours rather
    than epochs, because epoch length differs between a symbol's pairs.
    """
    legs_df = _get_current_legs(funding, now, max_age_min)
    yields_df = pairs.compute_pair_yields(
        pairs.join_across_venues(SYMBOL_KEY, short=legs_df, long=legs_df)
    )
    rank_window = Window.partitionBy(*SYMBOL_KEY).orderBy(
        "breakeven_hours", *pairs.VENUE_PAIR
    )
    return (
        pairs.with_real_cost_breakeven(yields_df, venue_fees, pair_costs, costs)
        .withColumn(
            "breakeven_hours", col("breakeven_epochs") * col("binding_interval_h")
        )
        .withColumn("pair_rank", row_number().over(rank_window))
    )


def liquid_spreads(
    funding: DataFrame,
    gates: SpreadThresholds = SpreadThresholds(),
    *,
    now: datetime | None = None,
    max_age_min: float = MAX_AGE_MIN,
) -> DataFrame:
    """Return each symbol's widest spread between tradable legs, widest first.

    Only the latest row of each series is considered, with no fallback to an older, more liquid row.
    """
    latest_df = latest_funding(funding, now=now, max_age_min=max_age_min)
    return pairs.compute_liquid_spreads(latest_df, gates).orderBy(
        desc("delta_apy"), "symbol"
    )


def spread_gate_attrition(
    funding: DataFrame,
    gates: SpreadThresholds = SpreadThresholds(),
    *,
    now: datetime | None = None,
    max_age_min: float = MAX_AGE_MIN,
) -> DataFrame:
    """Count, per venue, the current series that qualify as ``legs`` or fail each liquidity check.

    A series can fail several checks. Unknown values are counted separately, because a venue that
    never reports open interest is excluded from every spread, regardless of its liquidity.
    """
    checks = pairs.build_liquidity_checks(gates)
    return (
        latest_funding(funding, now=now, max_age_min=max_age_min)
        .groupBy("exchange")
        .agg(
            count("*").alias("series"),
            count_if(pairs.is_liquid_leg(gates)).alias("legs"),
            *[
                count_if(~passed).alias(f"low_{name}")
                for name, passed in checks.items()
            ],
            count_if(checks["volume"].isNull()).alias("unknown_volume"),
            count_if(checks["open_interest"].isNull()).alias("unknown_open_interest"),
        )
    )


def with_anomaly_flags(pairs_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Add flags indicating whether each pair's short and long legs are anomaly candidates."""
    venues_df = candidates_df.groupBy(*SYMBOL_KEY).agg(
        collect_set("exchange").alias("anomalous_venues")
    )
    anomalous_venues = coalesce("anomalous_venues", array())
    return pairs_df.join(venues_df, SYMBOL_KEY, "left").select(
        *pairs_df.columns,
        array_contains(anomalous_venues, col("short_venue")).alias("short_anomalous"),
        array_contains(anomalous_venues, col("long_venue")).alias("long_anomalous"),
    )


def filter_anomalous_pairs(pairs_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Keep pairs with an anomaly candidate on either leg, adding a flag for each leg."""
    flagged_df = with_anomaly_flags(pairs_df, candidates_df)
    return flagged_df.where(col("short_anomalous") | col("long_anomalous"))
