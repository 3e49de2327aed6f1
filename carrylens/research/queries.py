"""Research queries over a directory of input tables, as of the latest tick with default settings."""

from pyspark.sql import DataFrame, SparkSession

from carrylens.research import (
    backtest,
    basis,
    episodes,
    models,
    payouts,
    positions,
    profiles,
    spreads,
    venues,
)
from carrylens.session import new_work_dir
from carrylens.sources.inputs import Inputs, read_funding


def replay_breakeven(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the breakeven ranking at five-minute intervals."""
    inputs = Inputs(spark, tables_dir)
    funding = inputs.read("funding")
    now = inputs.newest_tick()
    return backtest.with_breakeven_rank(backtest.replay_pairs(funding, now=now))


def alert_realized_carry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the realized carry of each historical alert over three epochs."""
    inputs = Inputs(spark, tables_dir)
    return backtest.alert_realized_carry(
        inputs.read("funding"), now=inputs.newest_tick()
    )


def carry_position_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest holding each alerted pair until its spread closes."""
    inputs = Inputs(spark, tables_dir)
    return positions.carry_position_backtest(
        inputs.read("funding"), now=inputs.newest_tick()
    )


def replay_anomaly_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every tick at which a series qualified as a persistent anomaly."""
    return backtest.replay_anomaly_candidates(read_funding(spark, tables_dir))


def anomaly_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the signals produced by each of 27 anomaly threshold combinations."""
    return backtest.anomaly_threshold_sweep(read_funding(spark, tables_dir))


def anomaly_half_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each anomaly episode with the time it took to decay to half its peak."""
    return episodes.anomaly_half_life(read_funding(spark, tables_dir))


def half_life_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each venue's share of anomalies not yet halved at horizons of 15 minutes to a day."""
    return episodes.half_life_survival(anomaly_half_life(spark, tables_dir))


def anomaly_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge a symbol's overlapping anomalies across venues into waves, with each origin venue."""
    return episodes.anomaly_waves(
        episodes.anomaly_episodes(read_funding(spark, tables_dir))
    )


def settled_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rate settled at each payout, with a running total per series."""
    inputs = Inputs(spark, tables_dir)
    return payouts.settled_funding(inputs.read("funding"), now=inputs.newest_tick())


def predicted_rate_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each venue's predicted rate against a no-change baseline."""
    inputs = Inputs(spark, tables_dir)
    return payouts.predicted_rate_accuracy(
        inputs.read("funding"), now=inputs.newest_tick()
    )


def post_payout_reversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the APY change from just before each payout to an hour after it."""
    return payouts.post_payout_reversion(read_funding(spark, tables_dir))


def basis_during_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the mark-to-index basis under extreme and normal funding."""
    return basis.basis_during_anomalies(read_funding(spark, tables_dir))


def basis_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ticks whose basis is at least four deviations from the series' trailing-day baseline."""
    return basis.basis_anomalies(read_funding(spark, tables_dir))


def pair_basis_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each venue pair's configured basis cost with the observed price gaps."""
    inputs = Inputs(spark, tables_dir)
    return basis.pair_basis_estimates(inputs.read("funding"), inputs.read("pair_costs"))


def localized_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find hourly anomalies not shared by the symbol's other venues."""
    return spreads.localized_anomalies(read_funding(spark, tables_dir))


def spread_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the duration in hours of each wide spread between two venues."""
    return spreads.spread_lifetimes(read_funding(spark, tables_dir))


def venue_pair_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank venue pairs by how often they had a symbol's widest spread."""
    return spreads.venue_pair_leaderboard(read_funding(spark, tables_dir))


def venue_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute lead-lag correlations of funding changes for each venue pair."""
    return venues.venue_lead_lag(read_funding(spark, tables_dir))


def venue_leadership_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score venues by how strongly their anomalies lead those of other venues."""
    return venues.venue_leadership_rank(read_funding(spark, tables_dir))


def venue_funding_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each venue's structural funding premium, controlling for the symbols it lists."""
    return venues.venue_funding_premium(read_funding(spark, tables_dir))


def hourly_apy_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample every series to hourly bars."""
    return profiles.hourly_apy_bars(read_funding(spark, tables_dir))


def approx_apy_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate absolute APY quantiles per venue and funding interval."""
    return profiles.approx_apy_quantiles(read_funding(spark, tables_dir))


def mean_reversion_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each series' mean-reversion half-life and long-run mean."""
    return profiles.mean_reversion_fit(read_funding(spark, tables_dir))


def series_behavior_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group series into five clusters by funding behaviour."""
    return profiles.series_behavior_clusters(read_funding(spark, tables_dir))


def apy_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast APY two hours ahead for the last day, using a model trained on earlier days."""
    inputs = Inputs(spark, tables_dir)
    work_dir = new_work_dir(spark, "apy_forecast")
    return models.forecast_apy(
        inputs.read("funding"), work_dir, now=inputs.newest_tick()
    ).predictions


def anomaly_persistence_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability that each of the last day's anomalies lasts four more hours."""
    inputs = Inputs(spark, tables_dir)
    funding = inputs.read("funding")
    now = inputs.newest_tick()
    work_dir = new_work_dir(spark, "anomaly_persistence")
    return models.predict_persistence(funding, work_dir, now=now).predictions
