"""Collector liveness and latency checks. Every row counts as a heartbeat, even with invalid values."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lead,
    least,
    lit,
    struct,
    timestamp_millis,
    when,
)

from carrylens.config import MAX_AGE_MIN, POLL_INTERVAL_S
from carrylens.functions.clock import (
    HOUR,
    MINUTE,
    ceil_timestamp,
    floor_timestamp,
    minute_boundaries_between,
    now_column,
    seconds_between,
    shift_timestamp,
    timestamp_sequence,
)
from carrylens.operators.frames import checkpointed, union_by_name
from carrylens.operators.quantiles import exact_quantiles
from carrylens.operators.sequences import (
    get_slice_index,
    with_neighbours,
    with_running_aggregate,
)
from carrylens.schema import SERIES_KEY

MAX_AGE_CANDIDATES_MIN = (1, 3, 5, 15, 60, 720)


def freshness_by_exchange(
    funding: DataFrame, *, now: datetime | None = None
) -> DataFrame:
    """Return the row count, symbol count and lag per venue, ordered by ascending lag.

    Uses the full history, so a stopped collector is still reported after the radar excludes it.
    """
    return (
        funding.groupBy("exchange")
        .agg(
            count("*").alias("rows_total"),
            count_distinct("symbol_canonical").alias("symbols_seen"),
            F.max("ts_utc").alias("last_ts"),
        )
        .withColumn(
            "lag_minutes", minute_boundaries_between("last_ts", now_column(now))
        )
        .orderBy("lag_minutes", "exchange")
    )


def stale_series(
    funding: DataFrame, *, now: datetime | None = None, max_age_min: float = MAX_AGE_MIN
) -> DataFrame:
    """Return series whose latest tick is older than ``max_age_min``, with the likely ``cause``.

    The cause is ``delisted`` if the venue kept reporting after the series went stale, and
    ``venue_silent`` otherwise.
    """
    series = funding.groupBy(*SERIES_KEY).agg(F.max("ts_utc").alias("last_ts"))
    venues = series.groupBy("exchange").agg(F.max("last_ts").alias("venue_last_ts"))
    expires_at = shift_timestamp("last_ts", max_age_min * MINUTE)
    cause = when(expires_at < col("venue_last_ts"), "delisted").otherwise(
        "venue_silent"
    )
    return (
        series.where(expires_at < now_column(now))
        .join(venues, "exchange")
        .withColumns(
            {"cause": cause, "age_s": seconds_between("last_ts", now_column(now))}
        )
    )


def tick_gap_distribution(funding: DataFrame) -> DataFrame:
    """Compute exact quantiles of the gaps between ticks per venue, for tuning the maximum age."""
    ticks = with_neighbours(
        funding.select("exchange", "ts_utc").distinct(), ["exchange"], "ts_utc"
    )
    gap_s = seconds_between("ts_utc", "next.ts_utc")
    gaps = checkpointed(ticks.select("exchange", gap_s.alias("gap_s")))
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    extra_aggs = [
        F.max("gap_s").alias("max_s"),
        count_if(col("gap_s") > 300).alias("gaps_over_5_min"),
    ]
    summary = exact_quantiles(
        gaps, ["exchange"], "gap_s", quantiles, count_as="gaps", also=extra_aggs
    )
    return summary.select("exchange", "gaps", *quantiles, "max_s", "gaps_over_5_min")


def venue_outages(
    funding: DataFrame, *, now: datetime | None = None, max_age_min: float = MAX_AGE_MIN
) -> DataFrame:
    """Return venue outages longer than ``max_age_min``; ``resumed_at`` is null if ongoing."""
    ticks = funding.groupBy("exchange", col("ts_utc").alias("last_tick")).agg(
        count_distinct("symbol_canonical").alias("symbols_before")
    )
    resumed_at = col("next.last_tick")
    return (
        with_neighbours(ticks, ["exchange"], "last_tick")
        .select(
            "exchange",
            "last_tick",
            resumed_at.alias("resumed_at"),
            seconds_between("last_tick", coalesce(resumed_at, now_column(now))).alias(
                "silent_s"
            ),
            "symbols_before",
        )
        .where(col("silent_s") > max_age_min * 60)
    )


def _compute_hourly_series_ages(funding: DataFrame, max_age_min: float) -> DataFrame:
    """Compute each series' age in minutes at every hour boundary, up to ``max_age_min``."""
    last_seen = funding.groupBy(
        *SERIES_KEY, ceil_timestamp("ts_utc", HOUR).alias("due")
    ).agg(F.max("ts_utc").alias("last_ts"))
    next_due = lead("due").over(Window.partitionBy(*SERIES_KEY).orderBy("due"))
    valid_until = least(
        shift_timestamp(next_due, -HOUR),
        shift_timestamp("last_ts", max_age_min * MINUTE),
    )
    return (
        last_seen.withColumn("until", valid_until)
        .withColumn("as_of", explode(timestamp_sequence("due", "until", HOUR)))
        .select(
            "as_of",
            *SERIES_KEY,
            (seconds_between("last_ts", "as_of") / 60).alias("age_min"),
        )
    )


def max_age_sweep(
    funding: DataFrame, max_ages_min: Sequence[int] = MAX_AGE_CANDIDATES_MIN
) -> DataFrame:
    """Count fresh series, fresh venues and pairable symbols per hour boundary and maximum age.

    A symbol is pairable when it is fresh on two or more venues. Each series' age is computed once
    per hour and compared with every threshold, so adding thresholds shuffles no extra rows.
    """
    fresh_cols = {age: f"fresh_within_{age}" for age in max_ages_min}
    fresh_counts = (
        _compute_hourly_series_ages(funding, max(max_ages_min))
        .groupingSets([("as_of", name) for name in SERIES_KEY], "as_of", *SERIES_KEY)
        .agg(
            *[
                count_if(col("age_min") <= age).alias(name)
                for age, name in fresh_cols.items()
            ]
        )
    )
    hour_spine = funding.agg(
        timestamp_sequence(
            ceil_timestamp(F.min("ts_utc"), HOUR), F.max("ts_utc"), HOUR
        ).alias("hours")
    ).select(explode("hours").alias("as_of"), lit(True).alias("in_history"))

    is_venue, is_symbol = (col(name).isNotNull() for name in SERIES_KEY)
    threshold_metrics = [
        struct(
            lit(age).alias("max_age_min"),
            F.sum(when(is_venue, col(name)).otherwise(0)).alias("fresh_series"),
            count_if(is_venue & (col(name) >= 1)).alias("fresh_venues"),
            count_if(is_symbol & (col(name) >= 2)).alias("pairable_symbols"),
        )
        for age, name in fresh_cols.items()
    ]
    return (
        union_by_name([fresh_counts, hour_spine])
        .groupBy("as_of")
        .agg(
            array(*threshold_metrics).alias("outcomes"),
            bool_or("in_history").alias("in_history"),
        )
        .where("in_history")
        .select("as_of", inline("outcomes"))
    )


def late_poll_audit(
    polls: DataFrame,
    *,
    poll_interval_s: float = POLL_INTERVAL_S,
    max_age_min: float = MAX_AGE_MIN,
) -> DataFrame:
    """Count redelivered, late, stale-on-arrival and out-of-order polls per venue and hour.

    A poll is ``late`` if it arrives after the next one is due, and ``overtaken`` (out of order)
    if a newer poll from the same venue arrived before it.
    """
    deduplicated = polls.groupBy(
        "poll_id",
        "exchange",
        timestamp_millis("poll_ts_ms").alias("polled_at"),
        "landed_at",
    ).agg(count("*").alias("deliveries"))
    # Order by poll time descending and break ties by latest arrival, so that only a strictly
    # newer poll can bring the running minimum below the current row's landed_at.
    with_earliest_arrival = with_running_aggregate(
        deduplicated,
        "first_landing_since",
        F.min,
        col("landed_at"),
        keys=["exchange"],
        order=[desc("polled_at"), desc("landed_at")],
        slice_by=-get_slice_index("polled_at", HOUR),
    )
    delay_s = seconds_between("polled_at", "landed_at")
    return with_earliest_arrival.groupBy(
        "exchange", floor_timestamp("polled_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("polls"),
        F.sum(col("deliveries") - 1).alias("redeliveries"),
        count_if(delay_s > poll_interval_s).alias("late"),
        count_if(delay_s > max_age_min * 60).alias("stale_on_arrival"),
        count_if(col("first_landing_since") < col("landed_at")).alias("overtaken"),
        F.max(delay_s).alias("max_delay_s"),
    )
