"""Run the end-to-end jobs on a directory of input tables, each in its own new data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carrylens.config import MAX_AGE_MIN, Config
from carrylens.plans.collect import (
    collect_polls,
    summarize_interval_sources,
    poll_report,
)
from carrylens.plans.cycle import run_cycle
from carrylens.plans.dashboard import build_dashboard
from carrylens.plans.dataset import write_anomaly_dataset
from carrylens.plans.report import summarize_reports_by_venue, write_reports
from carrylens.schema import FUNDING_SCHEMA
from carrylens.session import new_work_dir
from carrylens.sources.history import History
from carrylens.sources.inputs import Inputs


def _prepare_deployment(
    spark: SparkSession, tables_dir: str, overrides: tuple = ()
) -> Config:
    inputs = Inputs(spark, tables_dir)
    data_dir = new_work_dir(spark, "collector")
    config = Config(data_dir, inputs.enabled_venues(), interval_overrides=overrides)
    collect_polls(inputs.read("polls"), config)
    return config


def collect_polls_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the enabled venues' polls into an empty history and return its rows."""
    return (
        History(spark, _prepare_deployment(spark, tables_dir).history_dir)
        .read()
        .select(*FUNDING_SCHEMA.names)
    )


def collector_poll_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the enabled venues' polls and return row, fault and fallback counts per poll."""
    report_table = poll_report(spark, _prepare_deployment(spark, tables_dir))
    return report_table.read().select(*report_table.schema.names)


def collect_with_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest polls with the venues' interval overrides and report the remaining fallbacks."""
    overrides = Inputs(spark, tables_dir).settings("interval_overrides")
    return summarize_interval_sources(
        spark, _prepare_deployment(spark, tables_dir, overrides)
    )


def feeds_to_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed a history from the funding table, run one cycle on the feeds and return its alerts."""
    inputs = Inputs(spark, tables_dir)
    config = Config(new_work_dir(spark, "cycle"), inputs.enabled_venues())
    History(spark, config.history_dir).append(inputs.read("funding"))
    alerts_df = run_cycle(
        inputs.feeds(), inputs.read("venue_fees"), inputs.read("pair_costs"), config
    )
    return alerts_df.drop(
        "epoch_yield", "binding_interval_h", "priority", "title", "message"
    )


def research_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed a history from the funding table, write the reports and summarize them per venue."""
    inputs = Inputs(spark, tables_dir)
    config = Config(new_work_dir(spark, "research"), inputs.enabled_venues())
    History(spark, config.history_dir).append(inputs.read("funding"))
    return summarize_reports_by_venue(write_reports(spark, config), config.venues)


def radar_with_history(
    spark: SparkSession,
    tables_dir: str,
    *,
    symbol: str | None = None,
    venues: Sequence[str] | None = None,
    max_age_min: float = MAX_AGE_MIN,
) -> DataFrame:
    """Seed a history from the funding table and return live spreads with historical statistics."""
    inputs = Inputs(spark, tables_dir)
    selected_venues = tuple(venues or inputs.enabled_venues())
    config = Config(
        new_work_dir(spark, "dashboard"), selected_venues, max_age_min=max_age_min
    )
    History(spark, config.history_dir).append(inputs.read("funding"))
    return build_dashboard(inputs.feeds(), config, symbol=symbol).spreads


def anomaly_research_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return one record per anomaly with its half-life, lag, basis and payouts."""
    config = Config(new_work_dir(spark, "research"))
    History(spark, config.history_dir).append(Inputs(spark, tables_dir).read("funding"))
    return write_anomaly_dataset(spark, config)
