"""A watcher that keeps the daily summary of each series up to date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carrylens.config import Config
from carrylens.functions.clock import DAY, HOUR, floor_timestamp, utc_day
from carrylens.lake.summaries import TOTALS_SCHEMA, DailySummary, compute_series_totals
from carrylens.schema import SERIES_KEY, TIMESTAMP, columns
from carrylens.sources.days import Span, get_days_in_spans
from carrylens.sources.revised import VersionedTable
from carrylens.streaming.watcher import HistoryWatcher


class Summaries(HistoryWatcher):
    """Recomputes per-series totals for the affected hours and rolls them up into daily totals."""

    name = "summaries"

    def __init__(self, spark: SparkSession, config: Config) -> None:
        super().__init__(spark, config)
        schema = columns(TOTALS_SCHEMA, hour_start=TIMESTAMP)
        key_columns = ["hour_start", *SERIES_KEY]
        self.hours = VersionedTable(
            spark, self.path("hours"), schema, key_columns, "hour_start"
        )
        self.daily = DailySummary(spark, self.path("daily"))
        self.logs.append(self.hours.log)

    def refresh(self, spans: Sequence[Span], batch: str | None) -> None:
        hour_spans, day_spans = (
            [span.widened(interval) for span in spans] for interval in (HOUR, DAY)
        )
        hour_start = floor_timestamp("ts_utc", HOUR).alias("hour_start")
        updated_totals = compute_series_totals(
            self.history.read_spans(hour_spans), hour_start
        )
        self.hours.revise(hour_spans, updated_totals, batch=batch)
        hourly_totals = self.hours.read(day_spans).withColumn(
            "utc_day", utc_day("hour_start")
        )
        self.daily.restate(get_days_in_spans(day_spans), hourly_totals, batch=batch)

    def read(self) -> DataFrame:
        return self.daily.read()
