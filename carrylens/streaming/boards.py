"""Watchers that maintain current-state views: the latest row per series, and the anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from carrylens.config import Config
from carrylens.functions.clock import MINUTE
from carrylens.operators.series import newest_rows, filter_finite_apy
from carrylens.radar.current import find_persistent_anomalies
from carrylens.schema import (
    DOUBLE,
    FUNDING_SCHEMA,
    SERIES_KEY,
    STRING,
    TIMESTAMP,
    columns,
)
from carrylens.session import cached
from carrylens.sources.days import Span
from carrylens.sources.revised import VersionedTable
from carrylens.sources.table import Table
from carrylens.streaming.watcher import HistoryWatcher

STARTED, STOPPED = "started", "stopped"

_SERIES_SCHEMA = columns(exchange=STRING, symbol_canonical=STRING)
_CANDIDATES_SCHEMA = columns(
    _SERIES_SCHEMA,
    ts_utc=TIMESTAMP,
    apy_norm=DOUBLE,
    min_abs_apy=DOUBLE,
    min_volume_24h_usd=DOUBLE,
)
_CHANGES_SCHEMA = columns(
    columns(changed_at=TIMESTAMP), _SERIES_SCHEMA, change=STRING, apy_norm=DOUBLE
)


def _get_fresh_spans(
    watcher: HistoryWatcher, changed_spans: Sequence[Span] | None = None
) -> list[Span]:
    """Return the freshness window, or [] if the history is empty or all changes precede it.

    Age is measured from the latest stored row, even if it has no valid APY.
    """
    latest_ts = watcher.history.newest_tick()
    if latest_ts is None:
        return []
    cutoff = latest_ts - watcher.config.max_age_min * MINUTE
    is_unaffected = changed_spans is not None and all(
        span.end < cutoff for span in changed_spans
    )
    return [] if is_unaffected else [Span(cutoff, latest_ts)]


class LiveBoard(HistoryWatcher):
    """Maintains the latest valid row for each series, excluding stale series.

    Each batch reads only the freshness window of the history and writes only changed series.
    """

    name = "live_board"

    def __init__(self, spark: SparkSession, config: Config) -> None:
        super().__init__(spark, config)
        self.board = VersionedTable(
            spark, self.path("board"), FUNDING_SCHEMA, SERIES_KEY, "ts_utc"
        )
        self.logs.append(self.board.log)

    def refresh(self, spans: Sequence[Span], batch: str | None) -> None:
        if fresh_spans := _get_fresh_spans(self, spans):
            latest_df = newest_rows(
                filter_finite_apy(self.history.read_spans(fresh_spans))
            )
            self.board.revise(fresh_spans, latest_df, batch=batch)

    def read(self) -> DataFrame:
        return self.board.read(_get_fresh_spans(self))


class AnomalyWatch(HistoryWatcher):
    """Maintains the current anomaly candidates and logs their start and stop events."""

    name = "anomaly_watch"

    def __init__(self, spark: SparkSession, config: Config) -> None:
        super().__init__(spark, config)
        self.candidates = Table(spark, self.path("candidates"), _CANDIDATES_SCHEMA)
        self.changes = Table(spark, self.path("changes"), _CHANGES_SCHEMA, "changed_at")
        self.logs.append(self.changes)

    def refresh(self, spans: Sequence[Span], batch: str | None) -> None:
        if not (fresh_spans := _get_fresh_spans(self, spans)):
            return
        previous_df = self.candidates.read_for_update()
        anomalies_df = find_persistent_anomalies(
            self.history.read_spans(fresh_spans), self.config.anomaly
        )
        with cached(anomalies_df.select(*_CANDIDATES_SCHEMA.names)) as current_df:
            # Commit changes first: they can't be recomputed once the candidates are overwritten.
            changes_df = _diff_candidates(previous_df, current_df).withColumn(
                "changed_at", lit(fresh_spans[0].end)
            )
            self.changes.commit(changes_df, batch=batch)
            self.candidates.commit(
                self.candidates.clustered(current_df), batch=batch, replaces=previous_df
            )

    def read(self) -> DataFrame:
        return self.candidates.read()


def _diff_candidates(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return start and stop events for series that appear in only one of the two snapshots."""
    labeled_previous_df = previous_df.withColumn("change", lit(STOPPED))
    return (
        labeled_previous_df.unionByName(current_df.withColumn("change", lit(STARTED)))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("appearances"),
            F.max("change").alias("change"),
            F.max("apy_norm").alias("apy_norm"),
        )
        .where(col("appearances") == 1)
    )
