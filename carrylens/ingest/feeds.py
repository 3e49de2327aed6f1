"""Join the flat rate, ticker and open-interest feeds by tick.

The feeds are unioned and grouped by tick and symbol key. This one aggregation both deduplicates
and joins them, using a single shuffle sized by the record count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from carrylens.functions.intervals import INTERVAL_FIELDS, parse_stated_interval
from carrylens.functions.numbers import is_finite
from carrylens.functions.payloads import parse_json_object
from carrylens.ingest.canonical import to_canonical_rows, is_usable_rate
from carrylens.operators.frames import with_columns_no_pushdown, union_by_name
from carrylens.operators.skew import reduce_by_key
from carrylens.schema import FEED_KEY
from carrylens.sources.inputs import Feeds


def with_stated_interval(rates: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse ``info`` into ``interval_fields`` and ``stated_interval_h`` (null if not stated)."""
    parsed = rates.withColumn(
        "interval_fields", parse_json_object("info", INTERVAL_FIELDS)
    )
    interval_h = parse_stated_interval(col("interval_fields"), strict=strict)
    return with_columns_no_pushdown(parsed, stated_interval_h=interval_h)


def union_feeds(feeds: Feeds) -> DataFrame:
    """Union the feeds into one DataFrame with the key columns and one struct column per feed."""

    def pack_feed(name: str, feed: DataFrame) -> DataFrame:
        value_cols = [
            column for column in feed.columns if column not in ("record_id", *FEED_KEY)
        ]
        return feed.select(*FEED_KEY, struct("record_id", *value_cols).alias(name))

    return union_by_name(
        pack_feed(name, feed) for name, feed in feeds._asdict().items()
    )


def get_latest_feed_records(
    unioned: DataFrame, *extra_aggs: Column, sized_by: DataFrame | None = None
) -> DataFrame:
    """Return each feed's latest record per tick and symbol key.

    Results can be unioned and re-aggregated. ``extra_aggs`` must support this too, e.g. a sum or
    maximum aliased to its input column. Records are counted eagerly to size the shuffle; pass
    ``sized_by`` to count a cheaper DataFrame with the same keys instead.
    """
    keys = ("symbol_key", "poll_ts_ms", "exchange")
    latest_aggs = [F.max(name).alias(name) for name in Feeds._fields]
    return reduce_by_key(
        unioned,
        keys,
        lambda df: df.groupBy(*keys).agg(*latest_aggs, *extra_aggs),
        sized_by=sized_by,
    )


def flatten_feed_structs(latest_records: DataFrame) -> DataFrame:
    """Flatten the three feed structs into columns, which are null for an unmatched feed."""
    flattened = latest_records.select("*", *[f"{name}.*" for name in Feeds._fields])
    return flattened.drop("record_id", *Feeds._fields)


def canonicalize_feeds(feeds: Feeds, *, strict_intervals: bool = False) -> DataFrame:
    """Return one funding row per tick and symbol key whose latest rate record is usable.

    Intervals are parsed first to avoid shuffling the large ``info`` payloads. Set
    ``strict_intervals`` to prevent ``12h`` from being parsed as 2 hours.
    """
    parsed_rates = with_stated_interval(feeds.rates, strict=strict_intervals)
    rates = parsed_rates.drop("info", "interval_fields")
    latest_records = get_latest_feed_records(
        union_feeds(feeds._replace(rates=rates)), sized_by=union_feeds(feeds)
    )
    return to_canonical_rows(flatten_feed_structs(latest_records))


def ingest_counts(feeds: Feeds) -> DataFrame:
    """Count rate records, distinct keys, usable rates and enriched rates per venue and tick.

    A tick with only ticker or open-interest records is reported with zero counts.
    """
    rates = feeds.rates.select("record_id", *FEED_KEY, "symbol", "funding_rate")
    unioned = union_feeds(feeds._replace(rates=rates))
    flagged = unioned.withColumn("landed", col("rates").isNotNull().cast("bigint"))
    latest_records = get_latest_feed_records(flagged, F.sum("landed").alias("landed"))
    has_open_interest = is_finite("open_interest_value") | is_finite(
        "open_interest_amount"
    )
    return (
        flatten_feed_structs(latest_records)
        .groupBy("exchange", "poll_ts_ms")
        .agg(
            F.sum("landed").alias("records"),
            count_if(col("landed") > 0).alias("symbol_keys"),
            count_if(is_usable_rate()).alias("rows_usable"),
            count_if(is_usable_rate() & is_finite("quote_volume")).alias("with_volume"),
            count_if(is_usable_rate() & has_open_interest).alias("with_open_interest"),
        )
    )
