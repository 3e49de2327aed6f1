"""Point-in-time research reports on the funding history: freshness, anomalies and breakeven."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from carrylens.config import Config
from carrylens.health.collectors import freshness_by_exchange
from carrylens.operators.frames import create_local_df, union_by_name
from carrylens.operators.pairs import VENUE_PAIR
from carrylens.radar.current import anomaly_candidates, breakeven_epochs
from carrylens.schema import STRING, columns
from carrylens.sources.history import History
from carrylens.sources.table import save_all


class Reports(NamedTuple):
    """The three reports. Field names match the table names under ``reports``."""

    freshness: DataFrame
    anomalies: DataFrame
    breakeven: DataFrame


def write_reports(
    spark: SparkSession, config: Config, *, now: datetime | None = None
) -> Reports:
    """Overwrite the three report tables and return them. A missing history produces empty reports.

    ``now`` defaults to the history's latest tick, which suits a mirror that is not kept up to date.
    """
    history = History(spark, config.history_dir)
    now = now or history.newest_tick()
    freshness_kwargs = {"now": now, "max_age_min": config.max_age_min}
    recent_df = history.recent(**freshness_kwargs)
    reports = Reports(
        freshness=freshness_by_exchange(history.read(), now=now),
        anomalies=anomaly_candidates(recent_df, config.anomaly, **freshness_kwargs),
        breakeven=breakeven_epochs(recent_df, config.costs, **freshness_kwargs),
    )
    return Reports(**save_all(reports._asdict(), config.path("reports")))


def summarize_reports_by_venue(reports: Reports, venues: tuple[str, ...]) -> DataFrame:
    """Aggregate the reports per venue. Configured venues with no data get zero counts."""
    spark = reports.freshness.sparkSession
    combined_df = union_by_name(
        [
            create_local_df(
                spark, [(venue,) for venue in venues], columns(exchange=STRING)
            ),
            reports.freshness.select("exchange", "rows_total", "lag_minutes"),
            reports.anomalies.select("exchange", lit("anomaly").alias("role")),
            reports.breakeven.unpivot(
                "breakeven_epochs", VENUE_PAIR, "role", "exchange"
            ),
        ]
    )
    role = col("role")
    return combined_df.groupBy("exchange").agg(
        zeroifnull(F.sum("rows_total")).alias("rows_total"),
        F.max("lag_minutes").alias("lag_minutes"),
        count_if(role == "anomaly").alias("anomalies"),
        count_if(role == "short_venue").alias("short_legs"),
        count_if(role == "long_venue").alias("long_legs"),
        F.min("breakeven_epochs").alias("best_breakeven_epochs"),
    )
