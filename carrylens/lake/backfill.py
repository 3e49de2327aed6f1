"""Upsert refetched ticks into the funding history."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from carrylens.functions.clock import utc_day
from carrylens.operators.frames import materialize
from carrylens.operators.series import newest_rows
from carrylens.operators.skew import join_lookup, reduce_by_key
from carrylens.schema import FUNDING_SCHEMA, SERIES_KEY
from carrylens.session import cached
from carrylens.sources.days import (
    collect_distinct_days,
    compute_covering_spans,
    is_within_spans,
)
from carrylens.sources.history import History

_UPSERT_KEY = ["ts_utc", *SERIES_KEY]


def merge_backfill(history: History, backfill_df: DataFrame) -> DataFrame:
    """Upsert canonical rows by series and timestamp, and count the keys inserted and replaced.

    An incoming row replaces all existing rows with the same key. Only the affected days are
    rewritten, in a single commit, and the merge is idempotent. The returned counts are grouped
    by UTC day and exchange.
    """
    with cached(backfill_df.select(*FUNDING_SCHEMA.names)) as incoming:
        existing = history.read_for_update(
            collect_distinct_days(incoming, utc_day("ts_utc"))
        )

        # Existing rows outside the backfill time ranges pass through without a shuffle.
        in_backfill_range = is_within_spans(
            "ts_utc", compute_covering_spans(incoming, "ts_utc")
        )
        target = existing.select(*FUNDING_SCHEMA.names)
        target_in_range = target.where(in_backfill_range)

        # The joins below reuse this partitioning, so size the partitions for both join sides.
        reduce_by_upsert_key = partial(
            reduce_by_key,
            keys=_UPSERT_KEY,
            sized_by=incoming.unionByName(target_in_range),
        )
        deduplicated = reduce_by_upsert_key(
            incoming, reduction=partial(newest_rows, keys=_UPSERT_KEY)
        )
        target_keys = reduce_by_upsert_key(
            target_in_range.select(*_UPSERT_KEY), reduction=lambda keys: keys.distinct()
        )
        with cached(deduplicated, eager=True) as source:
            counts = materialize(_count_keys(source, target_keys))
            unmatched_target = join_lookup(
                target_in_range, source.select(*_UPSERT_KEY), _UPSERT_KEY, "left_anti"
            )
            merged = history.clustered(unmatched_target.unionByName(source))
            history.commit(
                target.where(~in_backfill_range).unionByName(merged), replaces=existing
            )
    return counts


def _count_keys(source: DataFrame, target_keys: DataFrame) -> DataFrame:
    # Force a sort-merge join: a compacted day's files are so small that Spark would otherwise
    # broadcast millions of its keys.
    flagged_target_keys = target_keys.withColumn("present", lit(True)).hint("merge")
    return (
        source.join(flagged_target_keys, _UPSERT_KEY, "left")
        .groupBy(utc_day("ts_utc").alias("utc_day"), "exchange")
        .agg(
            count_if(col("present").isNull()).alias("keys_inserted"),
            count("present").alias("keys_replaced"),
        )
    )
