"""Ingestion and audit queries over an input directory. Side outputs go to the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carrylens.health.quotes import payout_spacing_audit
from carrylens.ingest import feeds, intervals, logs, markets, polls
from carrylens.session import new_work_dir
from carrylens.sources.inputs import Inputs
from carrylens.sources.landing import land_polls, read_polls
from carrylens.sources.table import save


def canonicalize_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the three raw feeds and normalize them into funding rows."""
    return feeds.canonicalize_feeds(Inputs(spark, tables_dir).feeds())


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the received, usable and enriched rate records for each tick."""
    return feeds.ingest_counts(Inputs(spark, tables_dir).feeds())


def infer_funding_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the reported or fallback funding interval for each rate record."""
    return intervals.infer_funding_intervals(
        Inputs(spark, tables_dir).read("raw_rates")
    )


def interval_fallbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the series that use the fallback interval, with a sample payload."""
    return intervals.interval_fallbacks(Inputs(spark, tables_dir).read("raw_rates"))


def interval_strict_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rate records whose interval would change under strict parsing."""
    return intervals.audit_strict_intervals(Inputs(spark, tables_dir).read("raw_rates"))


def suggest_interval_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest new interval overrides by comparing payloads with observed payouts."""
    inputs = Inputs(spark, tables_dir)
    spacings_df = payout_spacing_audit(inputs.read("funding"))
    return intervals.suggest_interval_overrides(inputs.read("raw_rates"), spacings_df)


def eligible_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the swaps in the venue catalogs that are eligible for per-symbol polling."""
    return markets.get_eligible_markets(Inputs(spark, tables_dir).read("markets"))


def route_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rate records that match their venue's polling mode."""
    tables = map(Inputs(spark, tables_dir).read, ("raw_rates", "venues", "markets"))
    return markets.route_rates(*tables).select(
        "record_id", "exchange", "symbol_key", "route"
    )


def per_symbol_fetch_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute fetch coverage for each swap on venues that are polled per symbol."""
    tables = map(Inputs(spark, tables_dir).read, ("raw_rates", "venues", "markets"))
    return markets.per_symbol_fetch_coverage(*tables)


def collector_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count log events per day and venue, and quarantine lines that fail to parse."""
    parsed_df = logs.parse_logs(Inputs(spark, tables_dir).read("collector_logs"))
    save(logs.get_unparsed_lines(parsed_df), new_work_dir(spark, "log_quarantine"))
    return logs.count_daily_events(parsed_df)


def harvest_fallback_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the fields that each venue sends when its interval can't be parsed."""
    return logs.count_fallback_fields(
        logs.parse_logs(Inputs(spark, tables_dir).read("collector_logs"))
    )


def logged_fetch_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily success rate of per-symbol fetches from the logs."""
    return logs.summarize_fetch_success(
        logs.parse_logs(Inputs(spark, tables_dir).read("collector_logs"))
    )


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write poll errors and accepted entries separately, and return the errors."""
    polls_df = Inputs(spark, tables_dir).read("polls")
    quarantined_df = polls.quarantine_faults(
        polls_df, new_work_dir(spark, "validated_polls")
    )
    return quarantined_df.select("poll_id", "feed", "symbol_key", "exchange", "reason")


def unpack_poll_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the polls as JSON Lines, flatten them into feed tables, and return every entry."""
    work_dir = new_work_dir(spark, "unpacked_polls")
    land_polls(Inputs(spark, tables_dir).read("polls"), f"{work_dir}/landing")
    entries_df = polls.split_into_feeds(
        read_polls(spark, f"{work_dir}/landing"), work_dir
    )
    return entries_df.where(col("symbol_key").isNotNull()).select(
        "poll_id",
        "symbol_key",
        "exchange",
        "poll_ts",
        "in_rates",
        "in_tickers",
        "in_open_interest",
        "funding_rate",
        "mark_price",
        "quote_volume",
        "open_interest_value",
        "open_interest_amount",
    )
