"""Venue comparisons: lead-lag correlation, leadership ranking and funding premiums."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    lit,
    sort_array,
    stddev_pop,
    try_divide,
    when,
)

from carrylens.config import EXTREME_APY
from carrylens.functions.carry import extreme_apy_direction
from carrylens.functions.clock import HOUR, shift_timestamp
from carrylens.functions.numbers import median_of_sorted
from carrylens.operators.frames import materialize
from carrylens.operators.graphs import page_rank
from carrylens.operators.pairs import join_across_venues
from carrylens.operators.quantiles import exact_quantiles
from carrylens.operators.series import lag_one_hour, get_hourly_closes
from carrylens.schema import SERIES_KEY
from carrylens.session import cached


def _explode_hourly_lags(df: DataFrame, lags: range) -> DataFrame:
    """Explode each row into one per ``lag_h``, shifting ``hour_start`` back by that many hours."""
    lagged = df.withColumn("lag_h", explode(lit(list(lags))))
    return lagged.withColumn(
        "hour_start", shift_timestamp("hour_start", -HOUR, col("lag_h"))
    )


def venue_lead_lag(funding: DataFrame, *, max_lag_h: int = 3) -> DataFrame:
    """Correlate hourly APY changes between venues at lags of up to ``max_lag_h`` hours.

    Samples are pooled over all symbols. They are partially aggregated per venue pair and lag
    within the join task, so the samples themselves are never shuffled.
    """
    change = col("apy_close") - lag_one_hour("apy_close")
    changes = (
        get_hourly_closes(funding)
        .select("hour_start", *SERIES_KEY, change.alias("change"))
        .where(col("change").isNotNull())
    )
    samples = join_across_venues(
        ["hour_start", "symbol_canonical"],
        first=changes,
        then=_explode_hourly_lags(changes, range(max_lag_h + 1)),
    )
    x, y = col("first.change"), col("then.change")
    can_correlate = (count("*") >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return samples.groupBy(
        col("first.exchange").alias("leader"),
        col("then.exchange").alias("follower"),
        col("then.lag_h").alias("lag_h"),
    ).agg(
        count("*").alias("samples"),
        when(can_correlate, correlation).alias("correlation"),
    )


def venue_leadership_rank(
    funding: DataFrame,
    *,
    abs_apy: float = EXTREME_APY,
    max_lag_h: int = 3,
    iterations: int = 30,
) -> DataFrame:
    """Rank venues by how often their anomalies lead, giving high-ranked followers more weight.

    Each time a symbol turns extreme on one venue shortly after another, the edge from follower
    to leader gains one unit of weight. ``score`` is the PageRank on this graph.
    """
    onsets = (
        get_hourly_closes(funding)
        .withColumn("was_calm", F.abs(lag_one_hour("apy_close")) < abs_apy)
        .withColumn("direction", extreme_apy_direction("apy_close", abs_apy))
        .where(col("was_calm") & (col("direction") != 0))
        .select("hour_start", *SERIES_KEY, "direction")
    )
    onset_pairs = join_across_venues(
        ["hour_start", "symbol_canonical", "direction"],
        first=onsets,
        then=_explode_hourly_lags(onsets, range(1, max_lag_h + 1)),
    )
    edges = onset_pairs.groupBy(
        col("then.exchange").alias("source"), col("first.exchange").alias("target")
    ).agg(count("*").alias("weight"))
    return page_rank(edges, iterations=iterations).toDF(
        "exchange", "leads", "follows", "score"
    )


def venue_funding_premium(funding: DataFrame, *, sweeps: int = 10) -> DataFrame:
    """Estimate each venue's funding premium relative to other venues listing the same symbols.

    Tukey's median polish decomposes each series' mean APY into a symbol effect and a venue
    premium, making the estimate robust to differences in listings and to outlier series.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, not {sweeps}")
    symbol_window = Window.partitionBy("symbol_canonical")
    multi_venue_levels = (
        get_hourly_closes(funding)
        .groupBy(*SERIES_KEY)
        .agg(avg("apy_close").alias("level"))
        .withColumn("venues", count("*").over(symbol_window))
        .where(col("venues") >= 2)
        .drop("venues")
    )
    level = col("level")
    premium = col("premium_apy")
    symbol_effect = median_of_sorted(
        sort_array(collect_list(level - premium).over(symbol_window))
    )

    with cached(multi_venue_levels) as levels:
        series_count = levels.count()

        def compute_venue_medians(
            df: DataFrame, value: Column, output_col: str
        ) -> DataFrame:
            values = df.select("exchange", value.alias("value"))
            return materialize(
                exact_quantiles(
                    values,
                    ["exchange"],
                    "value",
                    {output_col: 0.5},
                    count_as="series",
                    at_most=series_count,
                )
            )

        fitted = levels.withColumn("premium_apy", lit(0.0))
        for _ in range(sweeps):
            net_levels = fitted.select(
                *SERIES_KEY, (level - symbol_effect).alias("net_level")
            )
            premiums = compute_venue_medians(
                net_levels, col("net_level"), "premium_apy"
            ).drop("series")
            fitted = levels.join(premiums, "exchange")
        abs_residual = F.abs(col("net_level") - premium)
        residuals = compute_venue_medians(
            net_levels.join(premiums, "exchange"), abs_residual, "median_abs_residual"
        )
    return premiums.join(residuals, "exchange").select(
        "exchange", "series", "premium_apy", "median_abs_residual"
    )
