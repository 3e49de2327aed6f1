"""One pipeline cycle from raw feeds to alerts: normalize, store, rank using actual costs, alert."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from carrylens.alerts.outbox import Outbox
from carrylens.config import Config
from carrylens.functions.clock import from_micros
from carrylens.ingest.feeds import canonicalize_feeds
from carrylens.operators.frames import materialize
from carrylens.radar import current
from carrylens.sources.history import History
from carrylens.sources.inputs import Feeds


def filter_new_ticks(feeds: Feeds, history: History) -> Feeds:
    """Keep records newer than their venue's high watermark in the history.

    Day partitions before the earliest rate record cannot contain later rows, so they are skipped.
    """
    min_poll_ms = feeds.rates.agg(F.min("poll_ts_ms")).first()[0]
    if min_poll_ms is None:
        return feeds
    first_day = from_micros(min_poll_ms * 1000).date()
    history.finish_pending()
    history_df = history.read(day for day in history.days() if day >= first_day)
    latest_ms = F.max(unix_millis("ts_utc"))
    watermarks_df = materialize(
        history_df.groupBy("exchange").agg(latest_ms.alias("stored_ms"))
    )
    is_new = col("stored_ms").isNull() | (col("poll_ts_ms") > col("stored_ms"))
    return Feeds(
        *(
            feed.join(watermarks_df, "exchange", "left").where(is_new).drop("stored_ms")
            for feed in feeds
        )
    )


def run_cycle(
    feeds: Feeds,
    venue_fees: DataFrame,
    pair_costs: DataFrame,
    config: Config,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Store the configured venues' new ticks, then post and return the resulting alerts.

    A pair triggers an alert if it breaks even on its actual costs within the configured limit and
    either leg has a persistent anomaly. ``now`` defaults to the history's latest tick, so
    rerunning a cycle with the same feeds adds no rows or alerts.
    """
    spark = feeds.rates.sparkSession
    history = History(spark, config.history_dir)
    enabled_feeds = feeds.where(col("exchange").isin(list(config.venues)))
    history.commit(canonicalize_feeds(filter_new_ticks(enabled_feeds, history)))

    now = now or history.newest_tick()
    freshness_kwargs = {"now": now, "max_age_min": config.max_age_min}
    recent_df = history.recent(**freshness_kwargs)
    anomalous_pairs_df = current.filter_anomalous_pairs(
        current.breakeven_with_costs(
            recent_df, venue_fees, pair_costs, config.costs, **freshness_kwargs
        ),
        current.anomaly_candidates(recent_df, config.anomaly, **freshness_kwargs),
    )
    outbox = Outbox(spark, config.outbox_dir)
    return outbox.post(anomalous_pairs_df, now=now, max_epochs=config.alert_max_epochs)
