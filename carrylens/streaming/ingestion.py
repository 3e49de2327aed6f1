"""Streaming ingestion: the always-on collector, and the join of separately arriving feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_millis

from carrylens.config import Config
from carrylens.ingest.canonical import is_usable_rate, liquidity_columns
from carrylens.ingest.feeds import (
    get_latest_feed_records,
    flatten_feed_structs,
    union_feeds,
)
from carrylens.plans.collect import (
    collect_polls,
    poll_report,
    quarantine,
    unread_intervals,
)
from carrylens.schema import (
    BIGINT,
    DOUBLE,
    FEED_KEY,
    FUNDING_SCHEMA,
    STRING,
    TIMESTAMP,
    columns,
)
from carrylens.session import cached
from carrylens.sources.days import compute_covering_spans
from carrylens.sources.history import History
from carrylens.sources.inputs import Feeds
from carrylens.sources.revised import VersionedTable
from carrylens.sources.table import Table
from carrylens.streaming.job import StreamingJob

_TICK_KEY_SCHEMA = columns(
    exchange=STRING, poll_ts_ms=BIGINT, symbol_key=STRING, poll_ts=TIMESTAMP
)
_RECORDS_SCHEMA = columns(
    _TICK_KEY_SCHEMA,
    rates=columns(
        record_id=BIGINT, symbol=STRING, funding_rate=DOUBLE, mark_price=DOUBLE
    ),
    tickers=columns(record_id=BIGINT, quote_volume=DOUBLE),
    open_interest=columns(
        record_id=BIGINT, open_interest_value=DOUBLE, open_interest_amount=DOUBLE
    ),
)
_JOINED_SCHEMA = columns(
    _TICK_KEY_SCHEMA,
    symbol=STRING,
    funding_rate=DOUBLE,
    volume_24h_usd=DOUBLE,
    open_interest_usd=DOUBLE,
)


class FundingRecorder(StreamingJob):
    """Appends a stream of funding rows to the history, including arbitrarily late rows."""

    name = "recorder"

    def __init__(self, spark: SparkSession, config: Config) -> None:
        super().__init__(spark, config)
        self.history = History(spark, config.history_dir)
        self.logs.append(self.history)

    def absorb(self, batch_df: DataFrame, batch: str) -> None:
        self.history.append(batch_df, batch=batch)

    def read(self) -> DataFrame:
        return self.history.read().select(*FUNDING_SCHEMA.names)


class PollCollector(FundingRecorder):
    """Ingests a stream of polls into the history, including arbitrarily late polls."""

    name = "collector"

    def __init__(self, spark: SparkSession, config: Config) -> None:
        super().__init__(spark, config)
        self.logs += [
            get_table(spark, config)
            for get_table in (quarantine, poll_report, unread_intervals)
        ]

    def absorb(self, batch_df: DataFrame, batch: str) -> None:
        collect_polls(batch_df, self.config, batch=batch)


class FeedJoiner(StreamingJob):
    """Joins the rate, ticker and open-interest streams, passed in that order, per tick.

    A rate is emitted immediately, without waiting for enrichment that may never arrive. Its row is
    updated whenever a ticker, open interest or a later record arrives for the same key. Each batch
    stores one row per key, with the latest record from each feed, and recomputes the affected ticks.
    """

    name = "joined_feeds"

    def __init__(self, spark: SparkSession, config: Config) -> None:
        super().__init__(spark, config)
        self.records = Table(spark, self.path("records"), _RECORDS_SCHEMA, "poll_ts")
        self.joined = VersionedTable(
            spark, self.path("joined"), _JOINED_SCHEMA, FEED_KEY, "poll_ts"
        )
        self.logs += [self.records, self.joined.log]

    def transform(self, *streams: DataFrame) -> DataFrame:
        projected_streams = (
            stream.select(*FEED_KEY, *_RECORDS_SCHEMA[feed_name].dataType.names)
            for feed_name, stream in zip(Feeds._fields, streams, strict=True)
        )
        return union_feeds(Feeds(*projected_streams)).withColumn(
            "poll_ts", timestamp_millis("poll_ts_ms")
        )

    def absorb(self, batch_df: DataFrame, batch: str) -> None:
        poll_ts = F.max("poll_ts").alias("poll_ts")
        with cached(get_latest_feed_records(batch_df, poll_ts)) as latest_df:
            self.records.append(latest_df, batch=batch)
            spans = compute_covering_spans(latest_df, "poll_ts")
            ticks_df = latest_df.select("exchange", "poll_ts_ms").distinct()
            stored_df = self.records.read_spans(spans).join(
                ticks_df, ticks_df.columns, "left_semi"
            )
            joined_df = (
                flatten_feed_structs(get_latest_feed_records(stored_df, poll_ts))
                .where(is_usable_rate())
                .select(
                    *_TICK_KEY_SCHEMA.names,
                    "symbol",
                    "funding_rate",
                    *liquidity_columns()
                )
            )
            self.joined.revise(spans, joined_df, among=ticks_df, batch=batch)

    def read(self) -> DataFrame:
        return self.joined.read().drop("poll_ts")
