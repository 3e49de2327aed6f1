"""Watchers that monitor collector health. Both build on per-venue, per-minute aggregates."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from carrylens.config import Config
from carrylens.functions.clock import (
    DAY,
    MINUTE,
    floor_timestamp,
    minute_boundaries_between,
    now_column,
    shift_timestamp,
)
from carrylens.lake.summaries import abs_apy_sum
from carrylens.operators.series import newest_tick
from carrylens.schema import BIGINT, DOUBLE, SERIES_KEY, STRING, TIMESTAMP, columns
from carrylens.sources.days import Span, is_within_spans
from carrylens.sources.revised import VersionedTable
from carrylens.sources.table import Table
from carrylens.streaming.watcher import HistoryWatcher

_VENUE_STATS_SCHEMA = columns(
    exchange=STRING,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    rows_total=BIGINT,
    abs_apy_sum=DOUBLE,
)
_VENUE_STATS_KEY = ("exchange", "first_ts")
_KNOWN_SERIES_SCHEMA = columns(exchange=STRING, symbol_canonical=STRING)
_REPORT_SCHEMA = columns(
    exchange=STRING,
    rows_total=BIGINT,
    symbols_seen=BIGINT,
    last_ts=TIMESTAMP,
    lag_minutes=BIGINT,
    abs_apy_sum=DOUBLE,
)


def _aggregate_venue_stats(stats: DataFrame, *keys: str) -> DataFrame:
    return stats.groupBy("exchange", *keys).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("rows_total").alias("rows_total"),
        F.sum("abs_apy_sum").alias("abs_apy_sum"),
    )


class _VenueWatcher(HistoryWatcher):
    def __init__(self, spark: SparkSession, config: Config) -> None:
        super().__init__(spark, config)
        self.minutes = VersionedTable(
            spark,
            self.path("minutes"),
            _VENUE_STATS_SCHEMA,
            _VENUE_STATS_KEY,
            "first_ts",
        )
        self.logs.append(self.minutes.log)

    def refresh(self, spans: Sequence[Span], batch: str | None) -> None:
        affected_rows = self.history.read_spans(spans)
        updated_stats = affected_rows.groupBy(
            "exchange", floor_timestamp("ts_utc", MINUTE)
        ).agg(
            F.min("ts_utc").alias("first_ts"),
            F.max("ts_utc").alias("last_ts"),
            count("*").alias("rows_total"),
            abs_apy_sum(),
        )
        self.minutes.revise(spans, updated_stats, batch=batch)
        day_spans = [span.widened(DAY) for span in spans]
        minute_stats = self.minutes.read(day_spans).withColumn(
            "midnight", floor_timestamp("first_ts", DAY)
        )
        self.publish(day_spans, minute_stats, affected_rows, batch)

    @abstractmethod
    def publish(
        self,
        day_spans: Sequence[Span],
        minute_stats: DataFrame,
        affected_rows: DataFrame,
        batch: str | None,
    ) -> None:
        """Update the results from all per-minute stats of the given days and ``affected_rows``."""


class UptimeMonitor(_VenueWatcher):
    """Maintains each venue's sessions of continuous reporting. A late row can merge two sessions.

    Stored sessions are split at midnight, so a batch updates only those of the affected days.
    """

    name = "uptime"

    def __init__(self, spark: SparkSession, config: Config) -> None:
        super().__init__(spark, config)
        self.sessions = VersionedTable(
            spark,
            self.path("sessions"),
            _VENUE_STATS_SCHEMA,
            _VENUE_STATS_KEY,
            "first_ts",
        )
        self.logs.append(self.sessions.log)
        self._max_gap = config.max_age_min * MINUTE

    def publish(
        self,
        day_spans: Sequence[Span],
        minute_stats: DataFrame,
        affected_rows: DataFrame,
        batch: str | None,
    ) -> None:
        self.sessions.revise(
            day_spans, self._joined(minute_stats, "midnight"), batch=batch
        )

    def read(self) -> DataFrame:
        sessions = self._joined(self.sessions.read()).drop("abs_apy_sum")
        now = now_column(newest_tick(sessions, "last_ts"))
        return sessions.withColumn(
            "alive", shift_timestamp("last_ts", self._max_gap) >= now
        )

    def _joined(self, stats: DataFrame, *partition_columns: str) -> DataFrame:
        """Sessionize each venue's stats, merging consecutive rows within the maximum gap."""
        window = Window.partitionBy("exchange", *partition_columns).orderBy("first_ts")
        exceeds_max_gap = col("first_ts") > shift_timestamp(
            F.lag("last_ts").over(window), self._max_gap
        )
        sessionized = stats.withColumn("after_pause", exceeds_max_gap).withColumn(
            "session", count_if("after_pause").over(window)
        )
        return _aggregate_venue_stats(
            sessionized, *partition_columns, "session"
        ).select(*_VENUE_STATS_SCHEMA.names)


class HealthReport(_VenueWatcher):
    """Maintains each venue's row count, symbol count and lag, without rescanning old days.

    The report is aggregated from per-venue daily stats and a table of every series seen so far.
    """

    name = "health"

    def __init__(self, spark: SparkSession, config: Config) -> None:
        super().__init__(spark, config)
        self.days = Table(spark, self.path("days"), _VENUE_STATS_SCHEMA)
        self.series = Table(spark, self.path("series"), _KNOWN_SERIES_SCHEMA)
        self.report = Table(spark, self.path("report"), _REPORT_SCHEMA)

    def publish(
        self,
        day_spans: Sequence[Span],
        minute_stats: DataFrame,
        affected_rows: DataFrame,
        batch: str | None,
    ) -> None:
        existing_stats = self.days.read_for_update()
        updated_stats = _aggregate_venue_stats(minute_stats, "midnight").drop(
            "midnight"
        )
        merged_stats = existing_stats.where(
            ~is_within_spans("first_ts", day_spans)
        ).unionByName(updated_stats)
        self.days.commit(
            self.days.clustered(merged_stats), batch=batch, replaces=existing_stats
        )

        batch_series = affected_rows.select(*SERIES_KEY).distinct()
        new_series = batch_series.join(
            self.series.read_for_update(), list(SERIES_KEY), "left_anti"
        )
        self.series.commit(self.series.clustered(new_series), batch=batch)

        daily_stats = self.days.read()
        symbol_counts = (
            self.series.read().groupBy("exchange").agg(count("*").alias("symbols_seen"))
        )
        lag = minute_boundaries_between(
            "last_ts", now_column(newest_tick(daily_stats, "last_ts"))
        )
        report = (
            _aggregate_venue_stats(daily_stats)
            .join(symbol_counts, "exchange")
            .withColumn("lag_minutes", lag)
        )
        self.report.replace(report)

    def read(self) -> DataFrame:
        return self.report.read()
