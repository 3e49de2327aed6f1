"""Parse collector text logs and summarize ticks, errors and unparseable payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode_outer,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    substr,
    translate,
    try_divide,
    when,
)

from carrylens.functions.clock import utc_day
from carrylens.operators.frames import with_columns_no_pushdown

# YYYY-MM-DD HH:MM:SS,mmm LEVEL LOGGER :: EVENT exchange=VENUE, optionally followed by details.
_EVENT_LINE_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"
    r" [^ ]+ [^ ]+ :: [^ ]+ exchange=[^ ]"
)
_DATE = 0
_TIME = 1
_EVENT = 5
_VENUE = 6
_DETAILS = 7

_ERROR_TYPE_PATTERN = r" err_type=([^ ]*)"
_TICK_DETAILS_PATTERN = r"\Arows=([0-9]{1,9})\z"
_FETCH_DETAILS_PATTERN = r"\Asymbols_attempted=([0-9]{1,9}) symbols_ok=([0-9]{1,9})\z"
_FALLBACK_DETAILS_PATTERN = r"(?s)\Asymbol=(.*?) info=(.*)"
_PAYLOAD_FIELD_PATTERN = r"'([A-Za-z0-9_]+)':"


def parse_logs(logs: DataFrame) -> DataFrame:
    """Add ``logged_at``, ``event``, ``exchange`` and ``details`` to every log line.

    ``logged_at`` is null for lines that are not venue events with a valid UTC timestamp, such as
    blank lines, truncated lines and continuations of multiline messages.
    """
    line = col("log_line")
    tokens = when(line.rlike(_EVENT_LINE_PATTERN), split(line, " ", _DETAILS + 1))
    date, time, event, venue, details = (
        get("words", index) for index in (_DATE, _TIME, _EVENT, _VENUE, _DETAILS)
    )
    iso_timestamp = concat(date, lit("T"), translate(time, ",", "."), lit("Z"))
    return with_columns_no_pushdown(
        logs.withColumn("words", tokens),
        logged_at=iso_timestamp.try_cast("timestamp_ltz"),
        event=event,
        exchange=substr(venue, lit(len("exchange=") + 1)),
        details=details,
    ).drop("words")


def get_unparsed_lines(parsed_logs: DataFrame) -> DataFrame:
    """Return the lines that failed to parse and are excluded from the summaries."""
    return parsed_logs.where(col("logged_at").isNull()).select("line_id", "log_line")


def count_daily_events(parsed_logs: DataFrame) -> DataFrame:
    """Count log lines and sum the rows reported by ticks per UTC day, venue, event and error type."""
    logged_row_count = regexp_extract("details", _TICK_DETAILS_PATTERN, 1).try_cast(
        "bigint"
    )
    rows_reported = coalesce(
        when(col("event") == "collector.tick", logged_row_count), lit(0)
    )
    return (
        parsed_logs.where(col("logged_at").isNotNull())
        .groupBy(
            utc_day("logged_at").alias("utc_day"),
            "exchange",
            "event",
            regexp_extract("log_line", _ERROR_TYPE_PATTERN, 1).alias("err_type"),
        )
        .agg(
            count("*").alias("line_count"),
            F.min("logged_at").alias("first_ts"),
            F.max("logged_at").alias("last_ts"),
            F.sum(rows_reported).alias("rows_reported"),
        )
    )


def count_fallback_fields(parsed_logs: DataFrame) -> DataFrame:
    """Count field names in each venue's interval fallback payloads to find override candidates.

    A payload with no fields is counted under an empty field name.
    """
    fallbacks = parsed_logs.where(
        col("logged_at").isNotNull()
        & (col("event") == "interval.fallback")
        & col("details").rlike(_FALLBACK_DETAILS_PATTERN)
    )
    symbol, payload = (
        regexp_extract("details", _FALLBACK_DETAILS_PATTERN, group) for group in (1, 2)
    )
    field_names = array_distinct(
        regexp_extract_all(payload, lit(_PAYLOAD_FIELD_PATTERN))
    )
    return (
        fallbacks.withColumn("symbol", symbol)
        .select(
            "exchange", "logged_at", "symbol", explode_outer(field_names).alias("name")
        )
        .groupBy("exchange", coalesce("name", lit("")).alias("field"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("symbol").alias("symbols"),
            F.max("logged_at").alias("last_ts"),
        )
    )


def summarize_fetch_success(parsed_logs: DataFrame) -> DataFrame:
    """Summarize the logged success rate of per-symbol fetches by UTC day and venue.

    ``worst_ok_share`` is the day's lowest per-tick success rate, which a daily mean would hide.
    """
    attempted, succeeded = (
        regexp_extract("details", _FETCH_DETAILS_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    fetch_events = parsed_logs.where(
        col("logged_at").isNotNull() & (col("event") == "funding.fallback")
    )
    return (
        fetch_events.withColumns({"attempted": attempted, "ok": succeeded})
        .where(col("attempted").isNotNull())
        .groupBy(utc_day("logged_at").alias("utc_day"), "exchange")
        .agg(
            count("*").alias("ticks"),
            F.sum("attempted").alias("symbols_attempted"),
            F.sum("ok").alias("symbols_ok"),
            try_divide(F.sum("ok"), F.sum("attempted")).alias("ok_share"),
            F.min(try_divide("ok", "attempted")).alias("worst_ok_share"),
        )
    )
