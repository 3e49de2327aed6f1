"""History maintenance queries over an input directory. Job outputs go to the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from carrylens.functions.numbers import finite_or_null
from carrylens.ingest.feeds import canonicalize_feeds
from carrylens.ingest.intervals import get_overridden_intervals
from carrylens.lake import cleaning
from carrylens.lake.backfill import merge_backfill
from carrylens.lake.summaries import DailySummary, SymbolSketches, abs_apy_sum
from carrylens.schema import SERIES_KEY
from carrylens.session import new_work_dir
from carrylens.sources.days import DAY_PARTITION_SCHEMA, partition_day
from carrylens.sources.history import History
from carrylens.sources.inputs import Inputs, read_funding
from carrylens.streaming.replay import NUM_DELIVERIES, select_delivery_rows

RECENT_HISTORY_MIN = 720


def read_recent_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the funding table into a partitioned history and read back its last twelve hours."""
    history = History(spark, new_work_dir(spark, "history"))
    history.append(read_funding(spark, tables_dir))
    return history.recent(history.newest_tick(), RECENT_HISTORY_MIN).select(
        "ts_utc",
        *SERIES_KEY,
        finite_or_null("funding_rate").alias("funding_rate"),
        finite_or_null("apy_norm").alias("apy_norm"),
        *DAY_PARTITION_SCHEMA.names,
    )


def backfill_merge_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the funding table into a history, upsert the raw feeds, and return daily merge metrics."""
    inputs = Inputs(spark, tables_dir)
    history = History(spark, new_work_dir(spark, "history"))
    history.append(inputs.read("funding"))
    merge_counts_df = merge_backfill(history, canonicalize_feeds(inputs.feeds()))
    return (
        history.read()
        .groupBy(partition_day().alias("utc_day"), "exchange")
        .agg(count("*").alias("rows_total"), abs_apy_sum())
        .join(merge_counts_df, ["utc_day", "exchange"], "left")
        .fillna(0, ["keys_inserted", "keys_replaced"])
        .select(
            "utc_day",
            "exchange",
            "rows_total",
            "keys_inserted",
            "keys_replaced",
            "abs_apy_sum",
        )
    )


def dedupe_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated history, and report duplicate and conflicting ticks."""
    return cleaning.dedupe_history(
        read_funding(spark, tables_dir), new_work_dir(spark, "deduped")
    )


def validate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the rows that fail validation, and count the violations.

    The schema is inferred from the table's files because it is also being validated.
    """
    inputs = Inputs(spark, tables_dir)
    raw_df = spark.read.parquet(inputs.path("funding"))
    return cleaning.validate_history(
        raw_df, inputs.read("venues"), new_work_dir(spark, "validated")
    )


def restate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history with the venues' interval overrides applied, and report the changes."""
    inputs = Inputs(spark, tables_dir)
    intervals_df = get_overridden_intervals(
        inputs.read("raw_rates"), inputs.read("interval_overrides")
    )
    target = History(spark, new_work_dir(spark, "restated"))
    return cleaning.restate_intervals(inputs.read("funding"), intervals_df, target)


def incremental_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the daily summary of each series incrementally from batches that overlap in time."""
    summary = DailySummary(spark, new_work_dir(spark, "daily_summary"))
    for batch_index in range(NUM_DELIVERIES):
        summary.merge(
            select_delivery_rows(read_funding(spark, tables_dir), batch_index),
            batch=f"delivery-{batch_index}",
        )
    return summary.read()


def approx_symbols_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct symbol counts per venue from stored sketches."""
    sketches = SymbolSketches(spark, new_work_dir(spark, "symbol_sketches"))
    sketches.merge(read_funding(spark, tables_dir))
    return sketches.read()
