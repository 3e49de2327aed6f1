"""Collector job that ingests landed polls into the funding history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when, zeroifnull

from carrylens.config import Config
from carrylens.functions.payloads import parse_json_object
from carrylens.ingest import polls
from carrylens.ingest.canonical import to_canonical_rows, is_usable_rate
from carrylens.ingest.intervals import apply_interval_overrides
from carrylens.lake.summaries import abs_apy_sum
from carrylens.operators.frames import repartition_to_cores
from carrylens.schema import BIGINT, SERIES_KEY, STRING, TIMESTAMP, TINYINT, columns
from carrylens.session import cached, run_concurrently
from carrylens.sources.history import History
from carrylens.sources.inputs import load_config_table
from carrylens.sources.table import Table

_UNPARSED_INTERVALS_SCHEMA = columns(
    poll_id=BIGINT,
    exchange=STRING,
    poll_ts=TIMESTAMP,
    symbol_key=STRING,
    symbol=STRING,
    override_h=TINYINT,
    info=STRING,
)


def quarantine(spark: SparkSession, config: Config) -> Table:
    """Return the table of quarantined poll bodies and entries, each with its reason."""
    return Table(spark, config.path("poll_quarantine"), polls.FAULTS_SCHEMA, "poll_ts")


def poll_report(spark: SparkSession, config: Config) -> Table:
    """Return the table of per-poll counts of rows written, faults and 8-hour fallbacks."""
    return Table(spark, config.path("poll_report"), polls.POLL_COUNTS_SCHEMA, "poll_ts")


def unread_intervals(spark: SparkSession, config: Config) -> Table:
    """Return the table of stored rows whose interval the generic rules could not parse.

    Each row either has ``override_h`` from its venue's override, or fell back to 8 hours and
    retains its ``info`` payload to help with writing an override.
    """
    return Table(
        spark, config.path("unread_intervals"), _UNPARSED_INTERVALS_SCHEMA, "poll_ts"
    )


def collect_polls(
    landed_df: DataFrame, config: Config, *, batch: str | None = None
) -> int:
    """Append the configured venues' polls to the history and return the number of rows written.

    The landed records are read and parsed once for the history and its three auxiliary tables.
    Duplicate polls produce duplicate rows, but rerunning a named ``batch`` is idempotent and only
    completes its outstanding writes.
    """
    spark = landed_df.sparkSession
    history = History(spark, config.history_dir)
    should_process = ~polls.is_complete_record() | col("exchange").isin(
        list(config.venues)
    )
    unpacked_df = polls.unpack_polls(
        repartition_to_cores(landed_df.where(should_process), source=landed_df)
    )

    is_unparsed = col("stated_interval_h").isNull()
    overridden_df = apply_interval_overrides(
        unpacked_df, load_config_table(spark, config, "interval_overrides")
    )
    with cached(
        overridden_df.withColumn("info", when(is_unparsed, col("info")))
    ) as entries_df:
        rows_written = history.append(
            history.clustered(to_canonical_rows(entries_df)), batch=batch
        )
        unparsed_df = entries_df.where(
            is_usable_rate() & (is_unparsed | col("override_h").isNotNull())
        )
        writes = [
            partial(
                quarantine(spark, config).append,
                polls.extract_faults(entries_df),
                batch=batch,
            ),
            partial(
                poll_report(spark, config).append,
                polls.compute_poll_counts(entries_df),
                batch=batch,
            ),
            partial(unread_intervals(spark, config).append, unparsed_df, batch=batch),
        ]
        run_concurrently(spark, writes)
    return rows_written


def summarize_interval_sources(spark: SparkSession, config: Config) -> DataFrame:
    """Return row, override and fallback counts and the latest fallback for each stored series."""
    is_fallback = col("override_h").isNull()
    fallback_struct = when(
        is_fallback, struct("poll_ts", "poll_id", "symbol_key", "info")
    )
    unparsed_stats_df = (
        unread_intervals(spark, config)
        .read()
        .groupBy("exchange", col("symbol").alias("symbol_canonical"))
        .agg(
            count("override_h").alias("overridden"),
            count_if(is_fallback).alias("fallbacks"),
            F.max(fallback_struct).alias("last"),
        )
    )
    history_by_series = History(spark, config.history_dir).read().groupBy(*SERIES_KEY)
    totals_df = history_by_series.agg(count("*").alias("rows_total"), abs_apy_sum())
    last_fallback = col("last")
    return totals_df.join(unparsed_stats_df, list(SERIES_KEY), "left").select(
        *SERIES_KEY,
        "rows_total",
        zeroifnull("overridden").alias("overridden"),
        zeroifnull("fallbacks").alias("fallbacks"),
        "abs_apy_sum",
        last_fallback.poll_ts.alias("last_fallback_ts"),
        last_fallback.poll_id.alias("last_fallback_poll_id"),
        when(
            parse_json_object(last_fallback.info).isNotNull(), last_fallback.info
        ).alias("last_fallback_info"),
    )
