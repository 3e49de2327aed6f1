"""The funding history: an append-only table of canonical rows, partitioned by UTC day."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from carrylens.config import MAX_AGE_MIN
from carrylens.functions.clock import MINUTE, resolve_now
from carrylens.operators.series import filter_fresh, newest_tick
from carrylens.schema import FUNDING_SCHEMA, SERIES_KEY
from carrylens.sources.table import Table

log = logging.getLogger(__name__)


class History(Table):
    """Funding rows partitioned as ``year=YYYY/month=MM/day=DD`` by their ``ts_utc``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, FUNDING_SCHEMA, day_of="ts_utc")
        self.best_order = (*SERIES_KEY, "ts_utc")

    def append(self, rows: DataFrame, *, batch: str | None = None) -> int:
        """Append rows and return the number written. An empty batch writes no data file."""
        row_count = super().append(rows, batch=batch)
        log.info("appended %d rows to %s", row_count, self.folder.root)
        return row_count

    def newest_tick(self) -> datetime | None:
        """Return the max ``ts_utc`` from the latest non-empty partition, or None without rows."""
        daily_max_ts = (newest_tick(self.read([day])) for day in reversed(self.days()))
        return next((ts for ts in daily_max_ts if ts is not None), None)

    def recent(
        self, now: datetime | None = None, max_age_min: float = MAX_AGE_MIN
    ) -> DataFrame:
        """Return the rows in the freshness window, without listing or reading other days' files."""
        as_of = resolve_now(now)
        start_date = (as_of - max_age_min * MINUTE).date()
        end_date = as_of.date() if now else date.max
        days = [day for day in self.days() if start_date <= day <= end_date]
        return filter_fresh(self.read(days), now, max_age_min)
