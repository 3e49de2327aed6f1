"""Parse raw polls into entries and separate valid entries from faults.

A poll contains all three responses for one tick, each a JSON object mapping symbol keys to
entries. They are joined within the poll's row, so parsing is stateless, needs no shuffle and works
for both batch and streaming. A malformed body or entry does not affect the rest of the poll.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    inline,
    is_variant_null,
    isnull,
    lit,
    map_zip_with,
    posexplode_outer,
    size,
    struct,
    timestamp_millis,
    to_json,
    when,
)

from carrylens.functions.clock import is_plausible_millis
from carrylens.functions.intervals import INTERVAL_FIELDS, parse_stated_interval
from carrylens.functions.payloads import (
    VARIANT_MAP_SCHEMA,
    parse_number,
    as_object,
    as_string,
    build_object_schema,
    parse_json_object,
)
from carrylens.ingest.canonical import is_usable_rate
from carrylens.operators.frames import with_columns_no_pushdown, repartition_to_cores
from carrylens.schema import BIGINT, STRING, TIMESTAMP, columns
from carrylens.session import cached
from carrylens.sources.inputs import Feeds
from carrylens.sources.table import save, save_all

FEEDS = Feeds._fields

# Numeric fields per feed, mapping JSON field names to column names.
NUMERIC_FIELDS = {
    "rates": {
        "fundingRate": "funding_rate",
        "nextFundingRate": "next_funding_rate",
        "predictedRate": "predicted_rate",
        "fundingTimestamp": "funding_timestamp",
        "nextFundingTimestamp": "next_funding_timestamp",
        "markPrice": "mark_price",
        "indexPrice": "index_price",
    },
    "tickers": {"quoteVolume": "quote_volume"},
    "open_interest": {
        "openInterestValue": "open_interest_value",
        "openInterestAmount": "open_interest_amount",
    },
}

_OTHER_FIELDS = {"rates": {"symbol": "variant", "info": "variant"}}

_POLL_SCHEMA = columns(poll_id=BIGINT, exchange=STRING, poll_ts=TIMESTAMP)
FAULTS_SCHEMA = columns(
    _POLL_SCHEMA, feed=STRING, symbol_key=STRING, reason=STRING, payload=STRING
)
POLL_COUNTS_SCHEMA = columns(
    _POLL_SCHEMA, rows_written=BIGINT, faults=BIGINT, fallbacks=BIGINT
)


def is_complete_record() -> Column:
    """Check that a raw record has a venue and a plausible poll timestamp. Truncated lines fail."""
    poll_ts_ms = col("poll_ts_ms")
    return (
        col("exchange").isNotNull()
        & poll_ts_ms.isNotNull()
        & is_plausible_millis(poll_ts_ms)
    )


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls by ``poll_id``. Rows with the same ID are redeliveries of one poll."""
    return repartition_to_cores(polls.dropDuplicates(["poll_id"]), source=polls)


def _build_fault(
    feed: str | None, symbol_key: Column, reason: Column, payload: Column
) -> Column:
    """Return a fault struct, or null if ``reason`` is null."""
    fault = struct(
        lit(feed).cast("string").alias("feed"),
        symbol_key.alias("symbol_key"),
        reason.alias("reason"),
        payload.alias("payload"),
    )
    return when(reason.isNotNull(), fault)


def _detect_record_fault(raw_cols: list[str]) -> Column:
    payload = to_json(struct(*raw_cols))
    return _build_fault(None, lit(None).cast("string"), lit("bad_record"), payload)


def _detect_body_fault(feed: str) -> Column:
    """Flag an unparseable body. A null body (a failed or unsupported fetch) is not a fault."""
    is_malformed = col(feed).isNotNull() & col(f"{feed}_body").isNull()
    return _build_fault(feed, lit(""), when(is_malformed, "bad_body"), col(feed))


def _detect_entry_fault(feed: str) -> Column:
    entry = col("entries")[feed]
    parsed_fields = col(f"{feed}_fields")
    reason = when(entry.isNull(), None).when(parsed_fields.isNull(), "not_object")
    if feed == "rates":
        reason = (
            reason.when(col("symbol").isNull(), "no_symbol")
            .when(parsed_fields.fundingRate.isNull(), "no_rate")
            .when(col("funding_rate").isNull(), "bad_rate")
        )
    return _build_fault(feed, col("symbol_key"), reason, to_json(entry))


def _entries_by_key() -> Column:
    """Merge the three bodies into one map from symbol key to each feed's entry (null if absent)."""
    rates, tickers, open_interest = (
        coalesce(f"{feed}_body", create_map().cast(VARIANT_MAP_SCHEMA))
        for feed in FEEDS
    )
    quotes = map_zip_with(
        rates,
        tickers,
        lambda _, rate, ticker: struct(rate.alias("rate"), ticker.alias("ticker")),
    )
    return map_zip_with(
        quotes,
        open_interest,
        lambda _, quote, interest: struct(
            quote.rate.alias("rates"),
            quote.ticker.alias("tickers"),
            interest.alias("open_interest"),
        ),
    )


def unpack_polls(polls: DataFrame) -> DataFrame:
    """Explode polls into one row per poll and symbol key, with typed fields and ``faults``.

    ``in_rates``, ``in_tickers`` and ``in_open_interest`` indicate which responses contain the key.
    A poll with no keys produces one row with a null ``symbol_key``. Malformed bodies are reported
    in the faults of the poll's first row. An incomplete record produces a single null-key row with
    a ``bad_record`` fault, timestamped with the processing time.
    """
    poll_cols = ["poll_id", "exchange", "poll_ts_ms"]
    is_complete = is_complete_record()
    bodies = polls.withColumns(
        {f"{f}_body": when(is_complete, parse_json_object(f)) for f in FEEDS}
    )
    poll_faults = when(is_complete, array(*map(_detect_body_fault, FEEDS))).otherwise(
        array(_detect_record_fault(polls.columns))
    )
    exploded = bodies.withColumn("body_faults", poll_faults).select(
        *poll_cols,
        "body_faults",
        posexplode_outer(_entries_by_key()).alias("position", "symbol_key", "entries"),
    )

    def parse_entry_fields(feed: str) -> Column:
        field_types = dict.fromkeys(NUMERIC_FIELDS[feed], "string") | _OTHER_FIELDS.get(
            feed, {}
        )
        return as_object(col("entries")[feed], build_object_schema(**field_types))

    numeric_cols = {
        column: parse_number(col(f"{feed}_fields")[json_name])
        for feed, field_mapping in NUMERIC_FIELDS.items()
        for json_name, column in field_mapping.items()
    }
    rate = col("rates_fields")
    typed = with_columns_no_pushdown(
        exploded.withColumns(
            {f"{feed}_fields": parse_entry_fields(feed) for feed in FEEDS}
        ),
        symbol=as_string(rate.symbol),
        interval_fields=as_object(rate.info, INTERVAL_FIELDS),
        **numeric_cols,
    )

    body_faults = when(col("position") > 0, array()).otherwise(col("body_faults"))
    poll_ts = when(is_complete, timestamp_millis("poll_ts_ms")).otherwise(
        lit(datetime.now(UTC))
    )
    return typed.select(
        *poll_cols,
        poll_ts.alias("poll_ts"),
        "symbol_key",
        *[col("entries")[feed].isNotNull().alias(f"in_{feed}") for feed in FEEDS],
        "symbol",
        *numeric_cols,
        parse_stated_interval(col("interval_fields")).alias("stated_interval_h"),
        when(~is_variant_null(rate.info), to_json(rate.info)).alias("info"),
        array_compact(
            concat(body_faults, array(*map(_detect_entry_fault, FEEDS)))
        ).alias("faults"),
    )


def extract_faults(entries: DataFrame) -> DataFrame:
    """Return one row per malformed body or invalid entry, with its reason and payload.

    The reasons are ``bad_body``, ``not_object`` and, for rates, ``no_symbol``, ``no_rate`` and
    ``bad_rate``. Only the first matching reason is reported for each entry.
    """
    return entries.select(*_POLL_SCHEMA.names, inline("faults"))


def flatten_feed(
    entries: DataFrame, feed: str, *, accepted_only: bool = False
) -> DataFrame:
    """Return one feed's entries as a flat table, optionally excluding those with a fault."""
    feed_entries = entries.where(col(f"in_{feed}"))
    if accepted_only:
        feed_entries = feed_entries.where(~array_contains("faults.feed", feed))
    value_cols = [*_OTHER_FIELDS.get(feed, {}), *NUMERIC_FIELDS[feed].values()]
    return feed_entries.select(
        "poll_id", "exchange", "poll_ts_ms", "symbol_key", *value_cols
    )


def compute_poll_counts(entries: DataFrame) -> DataFrame:
    """Count funding rows, faults and 8-hour fallbacks per poll. All counts may be zero."""
    return (
        entries.where(is_complete_record())
        .groupBy(*_POLL_SCHEMA.names)
        .agg(
            count_if(is_usable_rate()).alias("rows_written"),
            F.sum(size("faults")).alias("faults"),
            count_if(is_usable_rate() & isnull("stated_interval_h")).alias("fallbacks"),
        )
    )


def split_into_feeds(polls: DataFrame, output_dir: str) -> DataFrame:
    """Write one flat table per feed under ``output_dir`` and return the unpacked entries.

    Polls are deduplicated first. Feeds are derived from the saved entries, so the JSON is parsed
    only once.
    """
    entries = save(
        unpack_polls(deduplicate_polls(polls)).drop("faults"), f"{output_dir}/entries"
    )
    save_all({feed: flatten_feed(entries, feed) for feed in FEEDS}, output_dir)
    return entries


def quarantine_faults(polls: DataFrame, output_dir: str) -> DataFrame:
    """Write each feed's accepted entries and a ``quarantine`` table, and return the latter.

    Polls are deduplicated first, and every entry is either accepted or quarantined.
    """
    with cached(unpack_polls(deduplicate_polls(polls)), eager=True) as entries:
        accepted = {
            feed: flatten_feed(entries, feed, accepted_only=True) for feed in FEEDS
        }
        return save_all(
            {**accepted, "quarantine": extract_faults(entries)}, output_dir
        )["quarantine"]
