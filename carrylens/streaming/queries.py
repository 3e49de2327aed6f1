"""Queries that replay input tables through the streaming jobs, with a restart midway."""

from pyspark.sql import DataFrame, SparkSession

from carrylens.config import Config
from carrylens.session import new_work_dir
from carrylens.sources.inputs import FEED_TABLES, Inputs
from carrylens.streaming.boards import AnomalyWatch, LiveBoard
from carrylens.streaming.ingestion import FeedJoiner, PollCollector, FundingRecorder
from carrylens.streaming.replay import replay
from carrylens.streaming.venues import UptimeMonitor
from carrylens.streaming.watcher import HistoryWatcher
from carrylens.streaming.windows import BreakevenAlerts, WindowAlerts, WindowSpreads


def _replay_with_watcher(
    kind: type[HistoryWatcher], spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Stream the funding table into a new deployment's history, with a watcher consuming it."""
    config = Config(new_work_dir(spark, "stream"))
    inputs = Inputs(spark, tables_dir)
    return replay(
        FundingRecorder(spark, config), inputs, "funding", watcher=kind(spark, config)
    )


def stream_collect_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the history that the streaming collector builds from the enabled venues' polls."""
    inputs = Inputs(spark, tables_dir)
    config = Config(new_work_dir(spark, "stream"), inputs.enabled_venues())
    return replay(PollCollector(spark, config), inputs, "polls")


def stream_polls_to_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest polls as they arrive, and alert per window on pairs with a short breakeven time."""
    inputs = Inputs(spark, tables_dir)
    config = Config(
        new_work_dir(spark, "stream"),
        inputs.enabled_venues(),
        venue_fees=inputs.settings("venue_fees"),
        pair_costs=inputs.settings("pair_costs"),
    )
    alerts = WindowAlerts(spark, config)
    return replay(PollCollector(spark, config), inputs, "polls", watcher=alerts)


def stream_join_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each rate enriched with its volume and open interest, including late arrivals."""
    joiner = FeedJoiner(spark, Config(new_work_dir(spark, "stream")))
    return replay(joiner, Inputs(spark, tables_dir), *FEED_TABLES)


def stream_live_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the live board after streaming the whole funding table."""
    return _replay_with_watcher(LiveBoard, spark, tables_dir)


def stream_anomaly_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the anomaly candidates that remain after streaming the whole funding table."""
    return _replay_with_watcher(AnomalyWatch, spark, tables_dir)


def stream_uptime_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each venue's continuous reporting sessions, and whether the latest is still open."""
    return _replay_with_watcher(UptimeMonitor, spark, tables_dir)


def stream_window_spreads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each symbol's widest liquid spread per five-minute window."""
    return _replay_with_watcher(WindowSpreads, spark, tables_dir)


def stream_breakeven_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one alert per day for each pair that broke even within three epochs in any window."""
    return _replay_with_watcher(BreakevenAlerts, spark, tables_dir)
