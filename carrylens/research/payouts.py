"""Funding payout analysis: settled rates, prediction accuracy and post-payout reversion."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    isnotnull,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from carrylens.config import EXTREME_APY
from carrylens.functions.carry import MAX_FUNDING_INTERVAL, has_valid_next_payout
from carrylens.functions.clock import (
    DAY,
    HOUR,
    now_column,
    seconds_between,
    shift_timestamp,
)
from carrylens.functions.numbers import finite_or_null, is_finite
from carrylens.operators.frames import union_by_name
from carrylens.operators.sequences import (
    get_slice_index,
    explode_slices,
    with_neighbours,
    with_running_aggregate,
)
from carrylens.operators.series import get_apy_readings
from carrylens.schema import SERIES_KEY

# Round rate sums to this many decimals so results don't depend on floating-point summation order.
RATE_DECIMALS = 10


def get_settlements(
    funding: DataFrame, *, now: datetime | None = None, also: Sequence[str] = ()
) -> DataFrame:
    """Return the timestamp, rate and ``also`` columns of the last quote before each past payout.

    Only payouts announced in the input are returned; missing ones are not inferred.
    """
    is_past = col("next_funding_ts") <= now_column(now)
    valid_quotes = funding.where(
        is_finite("funding_rate") & has_valid_next_payout() & is_past
    )
    quote = struct(
        "ts_utc", "funding_rate", *[finite_or_null(name).alias(name) for name in also]
    )
    # This runs as a sort aggregate, which is only fast if the first key distinguishes the groups.
    payout_hash = xxhash64("next_funding_ts", *SERIES_KEY)
    return (
        valid_quotes.groupBy(
            payout_hash, col("next_funding_ts").alias("payout_ts"), *SERIES_KEY
        )
        .agg(F.max(quote).alias("quote"))
        .select(*SERIES_KEY, "payout_ts", "quote.*")
    )


def settled_funding(funding: DataFrame, *, now: datetime | None = None) -> DataFrame:
    """Return the settled rate and cumulative rate at every payout of each series."""
    settlements = get_settlements(funding, now=now).select(
        *SERIES_KEY,
        "payout_ts",
        col("funding_rate").alias("settled_rate"),
        seconds_between("ts_utc", "payout_ts").alias("quote_age_s"),
    )
    return with_running_aggregate(
        settlements,
        "cumulative_rate",
        F.sum,
        col("settled_rate"),
        keys=SERIES_KEY,
        order=["payout_ts"],
        slice_by=get_slice_index("payout_ts", DAY),
    ).withColumn("cumulative_rate", F.round("cumulative_rate", RATE_DECIMALS))


def predicted_rate_accuracy(
    funding: DataFrame, *, now: datetime | None = None
) -> DataFrame:
    """Compute each venue's prediction error against the rate settled one payout later.

    ``naive_mae`` is the error of a no-change baseline, which a useful prediction must beat.
    """
    settlements = get_settlements(funding, now=now, also=["predicted_rate"]).drop(
        "ts_utc"
    )
    with_next = with_neighbours(
        settlements, SERIES_KEY, "payout_ts", ["funding_rate"], span=DAY
    )
    predicted = col("predicted_rate")
    actual = col("next.funding_rate")
    is_next_epoch = col("next.payout_ts") <= shift_timestamp(
        "payout_ts", MAX_FUNDING_INTERVAL
    )
    return (
        with_next.where(predicted.isNotNull() & is_next_epoch)
        .groupBy("exchange")
        .agg(
            count("*").alias("cases"),
            avg(F.abs(predicted - actual)).alias("mae"),
            avg(F.abs(col("funding_rate") - actual)).alias("naive_mae"),
            avg((signum(predicted) == signum(actual)).cast("int")).alias(
                "sign_hit_share"
            ),
        )
    )


def post_payout_reversion(
    funding: DataFrame,
    *,
    horizon: timedelta = HOUR,
    tolerance: timedelta = HOUR,
    abs_apy: float = EXTREME_APY,
    ticks: DataFrame | None = None,
) -> DataFrame:
    """Compare the APY just before each announced payout with the APY ``horizon`` after it.

    Both readings must be within ``tolerance`` of their target timestamps. If the initial APY is
    anomalous, ``reverted_share`` is the fraction of it that reverted.
    Pass a precomputed ``get_apy_readings(funding)`` result as ``ticks`` to reuse it.
    """
    ticks = get_apy_readings(funding) if ticks is None else ticks
    payouts = (
        funding.select(*SERIES_KEY, col("next_funding_ts").alias("payout_ts"))
        .where(col("payout_ts").isNotNull())
        .distinct()
    )
    earliest_ts, horizon_ts, latest_ts = (
        shift_timestamp("payout_ts", offset)
        for offset in (-tolerance, horizon, horizon + tolerance)
    )

    # Union two probe rows per payout with the readings and find their neighbours with lag/lead,
    # so each payout is compared with at most one reading on each side.
    probes = payouts.withColumn(
        "slice", explode_slices(earliest_ts, latest_ts)
    ).withColumn("ts_utc", explode(array("payout_ts", horizon_ts)))
    readings = ticks.select(
        *SERIES_KEY, "ts_utc", "apy_norm", get_slice_index("ts_utc").alias("slice")
    )
    combined = union_by_name([readings, probes]).repartition("slice", *SERIES_KEY)
    reading = when(isnotnull("apy_norm"), struct("ts_utc", "apy_norm"))
    slice_window = Window.partitionBy("slice", *SERIES_KEY).orderBy(
        "ts_utc", col("reading").isNotNull()
    )
    with_adjacent_readings = combined.withColumn("reading", reading).withColumns(
        {
            "before": expr("lag(reading) IGNORE NULLS").over(slice_window),
            "after": expr("lead(reading) IGNORE NULLS").over(slice_window),
        }
    )

    ts = col("ts_utc")
    before = col("before")
    after = col("after")
    is_anomalous = F.abs(before.apy_norm) >= abs_apy
    reverted_share = try_divide(before.apy_norm - after.apy_norm, before.apy_norm)
    return (
        with_adjacent_readings.where(col("payout_ts").isNotNull())
        .groupBy("payout_ts", *SERIES_KEY)
        .agg(
            F.max(when(ts == col("payout_ts"), before)).alias("before"),
            F.min(when(ts == horizon_ts, after)).alias("after"),
        )
        .where((before.ts_utc >= earliest_ts) & (after.ts_utc <= latest_ts))
        .select(
            *SERIES_KEY,
            "payout_ts",
            before.ts_utc.alias("before_ts"),
            after.ts_utc.alias("after_ts"),
            before.apy_norm.alias("apy_before"),
            after.apy_norm.alias("apy_after"),
            (after.apy_norm - before.apy_norm).alias("apy_change"),
            is_anomalous.alias("anomalous"),
            when(is_anomalous, reverted_share).alias("reverted_share"),
        )
    )
