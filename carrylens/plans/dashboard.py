"""Operator dashboard that shows each live spread with historical statistics for the same pair."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, median, when, zeroifnull

from carrylens.config import WIDE_SPREAD_APY, Config
from carrylens.functions.numbers import display_percent
from carrylens.operators.frames import materialize
from carrylens.operators.pairs import VENUE_PAIR
from carrylens.operators.series import get_hourly_closes
from carrylens.radar import browse, current, live
from carrylens.sources.history import History
from carrylens.sources.inputs import Feeds


class Dashboard(NamedTuple):
    """The live ``spreads``, widest first, and the ``history`` of the selected symbol, if any."""

    spreads: DataFrame
    history: DataFrame


def build_dashboard(
    feeds: Feeds,
    config: Config,
    *,
    symbol: str | None = None,
    now: datetime | None = None
) -> Dashboard:
    """Compute live spreads from the feeds and add historical statistics and anomaly flags.

    ``config`` supplies the venues, spread thresholds and maximum age. The history is never
    modified, and spreads are returned even if it is missing. ``now`` defaults to its latest tick.
    """
    history = History(feeds.rates.sparkSession, config.history_dir)
    snapshot_df = live.live_snapshot(feeds, config.venues)
    history_df = history.read()
    if symbol is not None:
        matches_symbol = col("symbol_canonical") == symbol
        snapshot_df = snapshot_df.where(matches_symbol)
        history_df = history_df.where(matches_symbol)
    widest_df = live.live_spreads(snapshot_df, config.gates).select(
        "symbol", *VENUE_PAIR, "delta_apy"
    )
    pairs_df = materialize(widest_df.withColumnRenamed("symbol", "symbol_canonical"))

    freshness_kwargs = {
        "now": now or history.newest_tick(),
        "max_age_min": config.max_age_min,
    }
    candidates_df = current.anomaly_candidates(
        history.recent(**freshness_kwargs), config.anomaly, **freshness_kwargs
    )
    enriched_df = pairs_df.join(
        _summarize_spread_history(pairs_df, history_df), "symbol_canonical", "left"
    )
    spreads_df = (
        current.with_anomaly_flags(enriched_df, candidates_df)
        .orderBy(desc("delta_apy"), "symbol_canonical")
        .select(
            col("symbol_canonical").alias("symbol"),
            *VENUE_PAIR,
            display_percent("delta_apy").alias("delta_apy_pct"),
            zeroifnull("hours_compared").alias("hours_compared"),
            zeroifnull("hours_wide").alias("hours_wide"),
            "median_delta_apy",
            "short_anomalous",
            "long_anomalous",
        )
    )
    return Dashboard(
        spreads_df, browse.symbol_history(history_df, symbol, config.venues)
    )


def _summarize_spread_history(pairs_df: DataFrame, funding: DataFrame) -> DataFrame:
    """Summarize each pair's hourly spreads, which are bounded at 8,784 rows per year."""
    short_apy, long_apy = (
        F.max(when(col("exchange") == col(venue_col), col("apy_close")))
        for venue_col in VENUE_PAIR
    )
    return (
        get_hourly_closes(funding)
        .join(pairs_df, "symbol_canonical")
        .groupBy("symbol_canonical", "hour_start")
        .agg((short_apy - long_apy).alias("spread"))
        .groupBy("symbol_canonical")
        .agg(
            count("spread").alias("hours_compared"),
            count_if(col("spread") >= WIDE_SPREAD_APY).alias("hours_wide"),
            median("spread").alias("median_delta_apy"),
        )
    )
