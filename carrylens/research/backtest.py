"""Point-in-time backtests of the radar, using only the data available at each timestamp."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lag,
    least,
    lit,
    row_number,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)

from carrylens.config import ALERT_MAX_EPOCHS, MAX_AGE_MIN, AnomalyRule, TradingCosts
from carrylens.functions.clock import (
    HOUR,
    MINUTE,
    ceil_timestamp,
    micros_sequence,
    now_column,
    shift_timestamp,
)
from carrylens.operators import pairs
from carrylens.operators.sequences import get_slice_index, explode_slices
from carrylens.operators.series import get_latest_n_rows, newest_rows, filter_finite_apy
from carrylens.research.payouts import RATE_DECIMALS, get_settlements
from carrylens.schema import SERIES_KEY

REPLAY_STEP = 5 * MINUTE

_SNAPSHOT_KEY = ("as_of", "symbol_canonical")


def replay_legs(
    funding: DataFrame,
    *,
    now: datetime | None = None,
    max_age_min: float = MAX_AGE_MIN,
    step: timedelta = REPLAY_STEP,
) -> DataFrame:
    """Return the latest fresh row per series at each ``as_of``, a multiple of ``step``.

    Each row is exploded to the timestamps at which it is fresh, avoiding a join to a time grid.
    """
    stale_after = least(
        shift_timestamp("ts_utc", max_age_min * MINUTE), now_column(now)
    )
    as_of_micros = micros_sequence(ceil_timestamp("ts_utc", step), stale_after, step)
    exploded = filter_finite_apy(funding).select(
        explode(as_of_micros).alias("as_of"), *pairs.LEG_COLUMNS
    )
    return newest_rows(
        exploded.withColumn("as_of", timestamp_micros("as_of")), ["as_of", *SERIES_KEY]
    )


def replay_pairs(
    funding: DataFrame,
    costs: TradingCosts = TradingCosts(),
    *,
    now: datetime | None = None,
    max_age_min: float = MAX_AGE_MIN,
    step: timedelta = REPLAY_STEP,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the breakeven pair for each symbol and ``as_of`` from ``replay_legs``.

    ``also`` adds aggregates over those legs. When it is given, groups with at least two legs but
    no positive-yield pair are retained, with a null ``breakeven_epochs``.
    """
    legs = replay_legs(funding, now=now, max_age_min=max_age_min, step=step)
    # Repartition first: each group has one leg per venue, and leg rows are narrower to shuffle
    # than partial aggregates.
    widest_pairs = pairs.select_widest_pairs(
        legs.repartition(*_SNAPSHOT_KEY), _SNAPSHOT_KEY, also=also
    )
    return pairs.with_flat_cost_breakeven(
        pairs.compute_pair_yields(widest_pairs, keep_others=bool(also)), costs
    )


def with_breakeven_rank(replayed_pairs: DataFrame) -> DataFrame:
    """Rank the pairs in each ``as_of`` by fastest breakeven. Expects at most one per symbol."""
    rank_window = Window.partitionBy("as_of").orderBy(
        "breakeven_epochs", "symbol_canonical"
    )
    return replayed_pairs.withColumn("board_rank", row_number().over(rank_window))


def alert_realized_carry(
    funding: DataFrame,
    costs: TradingCosts = TradingCosts(),
    *,
    now: datetime | None = None,
    max_epochs: int = ALERT_MAX_EPOCHS,
) -> DataFrame:
    """Compute the realized net carry of each replayed alert and whether it covered its costs.

    The position is held for ``max_epochs`` binding epochs, receiving the short leg's settled rates
    and paying the long leg's. Alerts whose holding period has not ended are excluded.
    """
    hold_until = shift_timestamp("as_of", max_epochs * HOUR, col("binding_interval_h"))
    alerts = (
        replay_pairs(funding, costs, now=now)
        .where(
            (col("breakeven_epochs") <= max_epochs) & (hold_until <= now_column(now))
        )
        .select(
            "as_of",
            "symbol_canonical",
            *pairs.VENUE_PAIR,
            "breakeven_epochs",
            hold_until.alias("hold_until"),
        )
    )
    held_legs = alerts.withColumn(
        "exchange", explode(array(*pairs.VENUE_PAIR))
    ).withColumn("slice", explode_slices("as_of", "hold_until"))

    # Holding periods align with the replay grid, so payouts can be pre-aggregated per grid step.
    # This bounds the row count per series and day on both sides of the join.
    payouts_by_step = (
        get_settlements(funding, now=now)
        .groupBy(*SERIES_KEY, ceil_timestamp("payout_ts", REPLAY_STEP).alias("paid_by"))
        .agg(count("*").alias("payouts"), F.sum("funding_rate").alias("rate"))
        .withColumn("slice", get_slice_index("paid_by"))
    )
    in_holding_period = (col("paid_by") > col("as_of")) & (
        col("paid_by") <= col("hold_until")
    )

    def sum_for_leg(side: str, col_name: str) -> Column:
        is_leg_payout = in_holding_period & (col("exchange") == col(f"{side}_venue"))
        return F.sum(when(is_leg_payout, col(col_name)).otherwise(0))

    net_carry = (
        sum_for_leg("short", "rate") - sum_for_leg("long", "rate") - costs.round_trip
    )
    return (
        held_legs.join(payouts_by_step, [*SERIES_KEY, "slice"], "left")
        .groupBy(*alerts.columns)
        .agg(
            sum_for_leg("short", "payouts").alias("short_payouts"),
            sum_for_leg("long", "payouts").alias("long_payouts"),
            F.round(net_carry, RATE_DECIMALS).alias("net_carry"),
        )
        .withColumn("repaid", col("net_carry") >= 0)
    )


def _compute_rolling_minimums(
    funding: DataFrame, window_sizes: Sequence[int], max_age_min: float
) -> DataFrame:
    """Return the latest APY per series and tick, with rolling minimums for each window size n.

    ``apy_n`` and ``volume_n`` are the minimum absolute APY and volume over the latest n fresh
    rows, or null if there are fewer than n.
    """
    max_age = max_age_min * MINUTE
    sliced_rows = get_latest_n_rows(
        filter_finite_apy(funding), max(window_sizes), ["ts_utc", *SERIES_KEY]
    ).select(
        *SERIES_KEY,
        "ts_utc",
        "recency",
        "apy_norm",
        coalesce("volume_24h_usd", lit(0.0)).alias("volume"),
        explode_slices("ts_utc", shift_timestamp("ts_utc", max_age)).alias("slice"),
    )
    slice_window = Window.partitionBy("slice", *SERIES_KEY).orderBy(
        "ts_utc", desc("recency")
    )

    def lag_column(name: str, offset: int) -> Column:
        return lag(name, offset).over(slice_window) if offset else col(name)

    rolling_minimums = {}
    for n in window_sizes:
        all_fresh = lag_column("ts_utc", n - 1) >= shift_timestamp("ts_utc", -max_age)
        apys = array(*[F.abs(lag_column("apy_norm", offset)) for offset in range(n)])
        volumes = array(*[lag_column("volume", offset) for offset in range(n)])
        rolling_minimums[f"apy_{n}"] = when(all_fresh, array_min(apys))
        rolling_minimums[f"volume_{n}"] = when(all_fresh, array_min(volumes))

    in_own_slice = get_slice_index("ts_utc") == col("slice")
    return sliced_rows.withColumns(rolling_minimums).where(
        in_own_slice & (col("recency") == 1)
    )


def _is_anomaly_signal(rule: AnomalyRule) -> Column:
    n = rule.persistence
    return (col(f"apy_{n}") >= rule.abs_apy) & (
        col(f"volume_{n}") >= rule.min_volume_usd
    )


def replay_anomaly_candidates(
    funding: DataFrame,
    rule: AnomalyRule = AnomalyRule(),
    *,
    max_age_min: float = MAX_AGE_MIN,
) -> DataFrame:
    """Return every tick at which a series would have been an anomaly candidate."""
    return (
        _compute_rolling_minimums(funding, [rule.persistence], max_age_min)
        .where(_is_anomaly_signal(rule))
        .select(
            *SERIES_KEY,
            "ts_utc",
            "apy_norm",
            col(f"apy_{rule.persistence}").alias("min_abs_apy"),
            col(f"volume_{rule.persistence}").alias("min_volume_24h_usd"),
        )
    )


def anomaly_threshold_sweep(
    funding: DataFrame,
    *,
    abs_apy_pcts: Sequence[int] = (30, 50, 100),
    min_volumes: Sequence[int] = (500_000, 2_000_000, 10_000_000),
    persistences: Sequence[int] = (1, 3, 5),
    max_age_min: float = MAX_AGE_MIN,
) -> DataFrame:
    """Count the signals, series and symbols flagged by each combination of anomaly thresholds.

    Combinations are computed as columns and unpivoted last, so they share one scan of the history.
    """
    param_grid = {
        f"signals_{index}": params
        for index, params in enumerate(product(abs_apy_pcts, min_volumes, persistences))
    }
    per_series = (
        _compute_rolling_minimums(funding, persistences, max_age_min)
        .groupBy(*SERIES_KEY)
        .agg(
            *[
                count_if(_is_anomaly_signal(AnomalyRule(pct / 100, volume, n))).alias(
                    name
                )
                for name, (pct, volume, n) in param_grid.items()
            ]
        )
    )
    per_symbol = per_series.groupBy("symbol_canonical").agg(
        *[F.sum(name).alias(name) for name in param_grid],
        *[count_if(col(name) > 0).alias(f"series_with_{name}") for name in param_grid],
    )
    result_structs = [
        struct(
            lit(pct).alias("abs_apy_pct"),
            lit(volume).cast("bigint").alias("min_vol"),
            lit(n).alias("persist_n"),
            zeroifnull(F.sum(name)).alias("signals"),
            zeroifnull(F.sum(f"series_with_{name}")).alias("series"),
            count_if(col(name) > 0).alias("symbols"),
        )
        for name, (pct, volume, n) in param_grid.items()
    ]
    return per_symbol.agg(array(*result_structs).alias("outcomes")).select(
        inline("outcomes")
    )
