"""Basis analysis: a contract's price relative to its index and to its price on other venues."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    greatest,
    lit,
    sqrt,
    stack,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from carrylens.config import EXTREME_APY, TradingCosts
from carrylens.functions.carry import BASIS_POINTS, basis_bps
from carrylens.functions.clock import HOUR, steps_since_unix_epoch
from carrylens.functions.numbers import is_finite
from carrylens.operators.frames import with_columns_no_pushdown
from carrylens.operators.pairs import VENUE_PAIR, join_across_venues, with_basis_cost
from carrylens.operators.quantiles import exact_quantiles
from carrylens.operators.series import get_hourly_prices, get_max_per_tick
from carrylens.operators.skew import join_lookup
from carrylens.schema import SERIES_KEY
from carrylens.session import checkpointed


def basis_during_anomalies(
    funding: DataFrame, *, abs_apy: float = EXTREME_APY
) -> DataFrame:
    """Summarize the basis distribution by venue and funding regime (positive, negative, normal)."""
    apy = col("apy_norm")
    extreme_regime = when(apy >= abs_apy, "positive").when(apy <= -abs_apy, "negative")
    regime = extreme_regime.otherwise("normal")
    observations = funding.where(is_finite(apy)).select(
        "exchange",
        regime.alias("regime"),
        basis_bps("mark_price", "index_price").alias("bps"),
    )
    return exact_quantiles(
        observations,
        ["exchange", "regime"],
        "bps",
        {"p05_bps": 0.05, "p50_bps": 0.5, "p95_bps": 0.95},
        count_as="observations",
        also=[avg("bps").alias("mean_bps"), stddev_samp("bps").alias("stddev_bps")],
    )


def _compute_trailing_baselines(ticks: DataFrame, hours: int) -> DataFrame:
    """Return the min and max basis per series and hour, with a baseline from the preceding hours.

    Hourly variances are combined around the overall mean, which is numerically stable for a large,
    near-constant basis. Pre-aggregating also limits the window to one row per hour.
    """
    hourly_stats = ticks.groupBy(
        steps_since_unix_epoch("ts_utc", HOUR).alias("hour"), *SERIES_KEY
    ).agg(
        F.count("*").alias("n"),
        avg("basis_bps").alias("mean"),
        var_pop("basis_bps").alias("var"),
        F.min("basis_bps").alias("lowest"),
        F.max("basis_bps").alias("highest"),
    )
    trailing_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("hour").rangeBetween(-hours, -1)
    )
    count = F.sum("n").over(trailing_window)
    pooled_stats = hourly_stats.withColumns(
        {
            "baseline_ticks": count,
            "baseline_mean_bps": F.sum(col("n") * col("mean")).over(trailing_window)
            / count,
            "earlier": collect_list(struct("n", "mean", "var")).over(trailing_window),
        }
    )

    def add_squared_deviations(acc: Column, stats: Column) -> Column:
        mean_diff = stats.mean - col("baseline_mean_bps")
        return acc + stats.n * (stats.var + mean_diff * mean_diff)

    sum_of_squares = aggregate("earlier", lit(0.0), add_squared_deviations)
    stddev = sqrt(try_divide(sum_of_squares, col("baseline_ticks") - 1))
    return with_columns_no_pushdown(pooled_stats, baseline_stddev_bps=stddev)


def basis_anomalies(
    funding: DataFrame,
    *,
    min_z_score: float = 4,
    baseline_hours: int = 24,
    min_baseline_ticks: int = 20,
    min_stddev_bps: float = 0.01,
) -> DataFrame:
    """Return ticks whose basis is a z-score outlier against the series' preceding full hours.

    Baselines with too few ticks or too little variance are skipped. Individual ticks are scored
    only in the few hours whose minimum or maximum basis is an outlier.
    """

    def z_score(col_name: str) -> Column:
        return try_divide(
            col(col_name) - col("baseline_mean_bps"), "baseline_stddev_bps"
        )

    basis = basis_bps("mark_price", "index_price")
    baseline_cols = ["baseline_ticks", "baseline_mean_bps", "baseline_stddev_bps"]
    candidate_hours = checkpointed(
        _compute_trailing_baselines(
            get_max_per_tick(funding, basis, "basis_bps"), baseline_hours
        )
        .where(
            (col("baseline_ticks") >= min_baseline_ticks)
            & (col("baseline_stddev_bps") >= min_stddev_bps)
            & (greatest(-z_score("lowest"), z_score("highest")) >= min_z_score)
        )
        .select("hour", *SERIES_KEY, *baseline_cols)
    )
    funding_with_hour = funding.withColumn(
        "hour", steps_since_unix_epoch("ts_utc", HOUR)
    )
    return (
        join_lookup(funding_with_hour, candidate_hours, ["hour", *SERIES_KEY], "inner")
        .groupBy(*SERIES_KEY, "ts_utc")
        .agg(
            F.max(basis).alias("basis_bps"),
            *[F.max(name).alias(name) for name in baseline_cols],
        )
        .withColumn("z_score", z_score("basis_bps"))
        .where(F.abs("z_score") >= min_z_score)
    )


def pair_basis_estimates(
    funding: DataFrame, pair_costs: DataFrame, costs: TradingCosts = TradingCosts()
) -> DataFrame:
    """Compare the observed hourly price gaps between venues with the configured basis cost.

    Gaps are symmetric, so they are computed once per venue pair and reported in both directions.
    """
    prices = checkpointed(get_hourly_prices(funding))
    left, right = col("one"), col("other")
    gap_bps = (
        F.abs(left.price - right.price)
        / ((left.price + right.price) / 2)
        * BASIS_POINTS
    )
    gaps = (
        join_across_venues(["hour_start", "symbol_canonical"], one=prices, other=prices)
        .where(left.exchange < right.exchange)
        .select(
            left.exchange.alias("one"),
            right.exchange.alias("other"),
            gap_bps.alias("bps"),
        )
    )
    quantiles = {"p50_gap_bps": 0.5, "p90_gap_bps": 0.9}
    gap_stats = exact_quantiles(
        gaps, ["one", "other"], "bps", quantiles, count_as="samples"
    )
    both_directions = stack(lit(2), left, right, right, left).alias(*VENUE_PAIR)
    directed_pairs = gap_stats.select(both_directions, "samples", *quantiles)
    return with_basis_cost(directed_pairs, pair_costs, costs, "configured_bps")
