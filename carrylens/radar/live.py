"""Live snapshot built from each venue's latest tick in the raw feeds, not from stored history."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    lit,
    when,
)

from carrylens.config import SpreadThresholds
from carrylens.functions.clock import now_column, seconds_between
from carrylens.functions.numbers import display_percent
from carrylens.ingest.feeds import canonicalize_feeds
from carrylens.operators.frames import union_by_name
from carrylens.operators.pairs import compute_liquid_spreads
from carrylens.operators.series import filter_finite_apy
from carrylens.schema import QUOTE_COLUMNS
from carrylens.sources.inputs import Feeds

_PERCENT_COLUMNS = ("apy_short", "apy_long", "delta_apy")


def get_current_ticks(feeds: Feeds, venues: Sequence[str]) -> dict[str | None, int]:
    """Return the latest ``poll_ts_ms`` across all feeds for each selected venue.

    All unselected venues are grouped under the key None.
    """
    ticks = union_by_name(feed.select("exchange", "poll_ts_ms") for feed in feeds)
    selected_venue = when(col("exchange").isin(list(venues)), col("exchange"))
    return dict(ticks.groupBy(selected_venue).agg(F.max("poll_ts_ms")).collect())


def live_snapshot(feeds: Feeds, venues: Sequence[str]) -> DataFrame:
    """Return the canonical rows for each selected venue's latest tick.

    The latest tick is determined across all feeds. If its rates failed to load, the venue is
    omitted, because falling back to an older tick would present stale data as live.
    """
    return build_snapshot_at(feeds, get_current_ticks(feeds, venues))


def build_snapshot_at(feeds: Feeds, ticks: Mapping[str | None, int]) -> DataFrame:
    """Return the canonical rows for each venue's given tick, pushing the filter to the scans."""
    venue_ticks = {venue: tick for venue, tick in ticks.items() if venue is not None}
    tick_map = create_map(
        *[lit(part) for entry in venue_ticks.items() for part in entry]
    )
    tick = col("poll_ts_ms")
    is_current = tick.isin(list(venue_ticks.values())) & (
        tick == tick_map.cast("map<string,bigint>")[col("exchange")]
    )
    return canonicalize_feeds(feeds.where(is_current))


def live_spreads(
    snapshot: DataFrame, thresholds: SpreadThresholds = SpreadThresholds()
) -> DataFrame:
    """Return each symbol's widest spread between liquid legs in a snapshot.

    A venue that lists a symbol under two keys contributes two legs.
    """
    return compute_liquid_spreads(
        filter_finite_apy(snapshot), thresholds, ties=("ts_utc", *QUOTE_COLUMNS)
    )


def spread_board(
    snapshot: DataFrame, thresholds: SpreadThresholds = SpreadThresholds()
) -> DataFrame:
    """Return live spreads as rounded percentages. Filtering and sorting use unrounded values."""
    spreads = live_spreads(snapshot, thresholds)
    return spreads.orderBy(desc("delta_apy"), "symbol").select(
        *[
            (
                display_percent(name).alias(f"{name}_pct")
                if name in _PERCENT_COLUMNS
                else name
            )
            for name in spreads.columns
        ]
    )


def snapshot_summary(snapshot: DataFrame, *, now: datetime | None = None) -> DataFrame:
    """Return one row with the snapshot's row count, venue count, and latest tick time and age."""
    return snapshot.agg(
        count("*").alias("rows_total"),
        count_distinct("exchange").alias("venues"),
        F.max("ts_utc").alias("newest_ts"),
        seconds_between(F.max("ts_utc"), now_column(now)).alias("age_s"),
    )


def symbol_universe(snapshot: DataFrame, funding: DataFrame) -> DataFrame:
    """Return the snapshot's symbols in sorted order, flagging those with stored history."""
    tagged_symbols = union_by_name(
        [
            snapshot.select("symbol_canonical", lit(False).alias("stored")),
            funding.select("symbol_canonical", lit(True).alias("stored")),
        ]
    )
    return (
        tagged_symbols.groupBy("symbol_canonical")
        .agg(
            bool_or("stored").alias("has_history"),
            bool_or(~col("stored")).alias("live"),
        )
        .where("live")
        .drop("live")
        .orderBy("symbol_canonical")
    )
