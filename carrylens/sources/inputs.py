"""Input tables stored in one directory, each as ``<name>.parquet``.

Instead of ``funding.parquet``, the directory may contain a partitioned history named ``funding``,
as a deployment's data directory does.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from carrylens import schema
from carrylens.config import Config
from carrylens.operators.frames import MAX_LOCAL_ROWS, create_local_df
from carrylens.operators.series import newest_tick
from carrylens.sources.days import DAY_PARTITION_GLOB
from carrylens.sources.folder import Folder
from carrylens.sources.history import History

SCHEMAS = {
    "funding": schema.FUNDING_SCHEMA,
    "polls": schema.POLLS_SCHEMA,
    "raw_rates": schema.RAW_RATES_SCHEMA,
    "raw_tickers": schema.RAW_TICKERS_SCHEMA,
    "raw_open_interest": schema.RAW_OPEN_INTEREST_SCHEMA,
    "markets": schema.MARKETS_SCHEMA,
    "collector_logs": schema.COLLECTOR_LOGS_SCHEMA,
    "venues": schema.VENUES_SCHEMA,
    "venue_fees": schema.VENUE_FEES_SCHEMA,
    "pair_costs": schema.PAIR_COSTS_SCHEMA,
    "interval_overrides": schema.INTERVAL_OVERRIDES_SCHEMA,
}

# These tables only provide enrichment or overrides, so a missing one is read as empty.
OPTIONAL_TABLES = (
    "raw_tickers",
    "raw_open_interest",
    "venue_fees",
    "pair_costs",
    "interval_overrides",
)

FEED_TABLES = ("raw_rates", "raw_tickers", "raw_open_interest")


class Feeds(NamedTuple):
    """The three flat feeds. Rates determine the output rows; the other two only enrich them."""

    rates: DataFrame
    tickers: DataFrame
    open_interest: DataFrame

    def where(self, condition: Column) -> "Feeds":
        """Filter every feed by the same condition."""
        return Feeds(*(feed_df.where(condition) for feed_df in self))


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in ``tables_dir``."""

    spark: SparkSession
    tables_dir: str

    def path(self, name: str) -> str:
        """Return the path of a table's file or directory."""
        history = self._history(name)
        return history.folder.root if history else f"{self.tables_dir}/{name}.parquet"

    def pattern(self, name: str) -> str:
        """Return a glob for a table's files. File streams accept a glob even for a single file."""
        if history := self._history(name):
            return history.folder.url(DAY_PARTITION_GLOB)
        return f"{self.tables_dir}/{name}[.]parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if history := self._history(name):
            return history.read()
        if name in OPTIONAL_TABLES and not Folder(self.spark, self.path(name)).exists():
            return create_local_df(self.spark, [], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def newest_tick(self) -> datetime | None:
        """Return the latest funding timestamp, which is used in place of wall-clock time."""
        history = self._history("funding")
        return history.newest_tick() if history else newest_tick(self.read("funding"))

    def feeds(self) -> Feeds:
        """Read the rate, ticker and open-interest feeds."""
        return Feeds(*map(self.read, FEED_TABLES))

    def enabled_venues(self) -> tuple[str, ...]:
        """Return the sorted names of the enabled venues, in the format ``Config`` expects."""
        return tuple(
            sorted(venue for venue, enabled, *_ in self.settings("venues") if enabled)
        )

    def settings(self, name: str) -> tuple[tuple, ...]:
        """Collect a small settings table as tuples, in the format ``Config`` expects."""
        rows = self.read(name).take(MAX_LOCAL_ROWS + 1)
        if len(rows) > MAX_LOCAL_ROWS:
            raise ValueError(
                f"{self.path(name)} is too large to be a table of settings"
            )
        return tuple(map(tuple, rows))

    def _history(self, name: str) -> History | None:
        if name != "funding":
            return None
        folder = Folder(self.spark, self.tables_dir)
        is_partitioned = not folder.exists(f"{name}.parquet") and folder.exists(name)
        return History(self.spark, folder.url(name)) if is_partitioned else None


def read_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the funding table from a directory of input tables."""
    return Inputs(spark, tables_dir).read("funding")


def load_config_table(spark: SparkSession, config: Config, name: str) -> DataFrame:
    """Load the config's ``venue_fees``, ``pair_costs`` or ``interval_overrides`` as a DataFrame."""
    return create_local_df(spark, getattr(config, name), SCHEMAS[name])
