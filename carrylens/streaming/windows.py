"""Watchers that pair venues in five-minute windows. A late row recomputes only its own window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from carrylens.alerts.outbox import build_alerts
from carrylens.config import Config
from carrylens.functions.clock import DAY, floor_timestamp, utc_day
from carrylens.operators import pairs
from carrylens.operators.series import newest_rows, filter_finite_apy
from carrylens.schema import (
    DATE,
    DOUBLE,
    FUNDING_SCHEMA,
    SERIES_KEY,
    STRING,
    TIMESTAMP,
    columns,
)
from carrylens.sources.days import SLOT_DURATION, Span
from carrylens.sources.inputs import load_config_table
from carrylens.sources.revised import VersionedTable
from carrylens.streaming.watcher import HistoryWatcher

WINDOW_DURATION = SLOT_DURATION

_PAIR_SCHEMA = columns(short_venue=STRING, long_venue=STRING)
_SPREADS_SCHEMA = columns(
    columns(window_start=TIMESTAMP, symbol=STRING),
    _PAIR_SCHEMA,
    apy_short=DOUBLE,
    apy_long=DOUBLE,
    delta_apy=DOUBLE,
)
_BREACHES_SCHEMA = columns(
    columns(window_start=TIMESTAMP, symbol_canonical=STRING),
    _PAIR_SCHEMA,
    epoch_yield=DOUBLE,
    total_cost=DOUBLE,
    breakeven_epochs=DOUBLE,
)
_DAILY_ALERTS_SCHEMA = columns(
    columns(utc_day=DATE, symbol_canonical=STRING),
    _PAIR_SCHEMA,
    window_start=TIMESTAMP,
    breakeven_epochs=DOUBLE,
)
_WINDOW_KEY = ("window_start", "symbol_canonical")
_DAILY_KEY = ("utc_day", "symbol_canonical", *pairs.VENUE_PAIR)


def _get_latest_legs_per_window(
    funding: DataFrame, leg_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row with a finite APY for each series and window."""
    window_start = floor_timestamp("ts_utc", WINDOW_DURATION).alias("window_start")
    windowed = filter_finite_apy(funding).select(window_start, *leg_columns)
    return newest_rows(windowed, ["window_start", *SERIES_KEY])


class WindowSpreads(HistoryWatcher):
    """Maintains each symbol's widest liquid spread in every window."""

    name = "window_spreads"

    def __init__(self, spark: SparkSession, config: Config) -> None:
        super().__init__(spark, config)
        key_columns = ["window_start", "symbol"]
        self.spreads = VersionedTable(
            spark, self.path("spreads"), _SPREADS_SCHEMA, key_columns, "window_start"
        )
        self.logs.append(self.spreads.log)

    def refresh(self, spans: Sequence[Span], batch: str | None) -> None:
        legs = _get_latest_legs_per_window(
            self.history.read_spans(spans), FUNDING_SCHEMA.names
        )
        spreads = pairs.compute_liquid_spreads(
            legs, self.config.gates, within=["window_start"]
        )
        self.spreads.revise(spans, spreads, batch=batch)

    def read(self) -> DataFrame:
        return self.spreads.read()


class WindowAlerts(HistoryWatcher):
    """Maintains an alert per window in which a symbol's pair breaks even within the epoch limit."""

    name = "window_alerts"

    def __init__(self, spark: SparkSession, config: Config) -> None:
        super().__init__(spark, config)
        table_path = self.path("breaches")
        self.breaches = VersionedTable(
            spark, table_path, _BREACHES_SCHEMA, _WINDOW_KEY, "window_start"
        )
        self.logs.append(self.breaches.log)

    def refresh(self, spans: Sequence[Span], batch: str | None) -> None:
        legs = _get_latest_legs_per_window(
            self.history.read_spans(spans), pairs.LEG_COLUMNS
        )
        breakevens = pairs.with_real_cost_breakeven(
            pairs.compute_pair_yields(pairs.select_widest_pairs(legs, _WINDOW_KEY)),
            load_config_table(self.spark, self.config, "venue_fees"),
            load_config_table(self.spark, self.config, "pair_costs"),
            self.config.costs,
        )
        breaches = breakevens.where(
            col("breakeven_epochs") <= self.config.alert_max_epochs
        )
        self.breaches.revise(spans, breaches, batch=batch)

    def read(self) -> DataFrame:
        return self.breaches.read()


class BreakevenAlerts(WindowAlerts):
    """Maintains an outbox with each pair's first breakeven alert per UTC day; sends nothing.

    All breaches are stored as well, so that when a late row invalidates the first, the next one
    replaces it.
    """

    name = "breakeven_alerts"

    def __init__(self, spark: SparkSession, config: Config) -> None:
        super().__init__(spark, config)
        table_path = self.path("outbox")
        self.outbox = VersionedTable(
            spark, table_path, _DAILY_ALERTS_SCHEMA, _DAILY_KEY, "window_start"
        )
        self.logs.append(self.outbox.log)

    def refresh(self, spans: Sequence[Span], batch: str | None) -> None:
        super().refresh(spans, batch)
        day_spans = [span.widened(DAY) for span in spans]
        affected_symbols = (
            self.breaches.log.read_spans(spans).select("symbol_canonical").distinct()
        )
        first_breaches = (
            self.breaches.read(day_spans, among=affected_symbols)
            .withColumn("utc_day", utc_day("window_start"))
            .groupBy(*_DAILY_KEY)
            .agg(
                F.min("window_start").alias("window_start"),
                min_by("breakeven_epochs", "window_start").alias("breakeven_epochs"),
            )
        )
        self.outbox.revise(
            day_spans, first_breaches, among=affected_symbols, batch=batch
        )

    def read(self) -> DataFrame:
        return self.outbox.read()

    def alerts(self) -> DataFrame:
        """Return the current alerts, formatted for delivery and timestamped by window start."""
        return build_alerts(self.read(), col("window_start"))
