"""Anomaly episodes: detection, half-life and propagation across venues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    product,
    sort_array,
    struct,
    unix_micros,
    when,
)

from carrylens.config import EXTREME_APY
from carrylens.functions.carry import extreme_apy_direction
from carrylens.functions.clock import DAY, seconds_between
from carrylens.operators.sequences import (
    join_asof,
    find_consecutive_runs,
    get_slice_index,
    with_running_aggregate,
)
from carrylens.operators.series import get_apy_readings
from carrylens.schema import SERIES_KEY
from carrylens.session import checkpointed

SURVIVAL_HORIZONS_MIN = (15, 30, 60, 120, 240, 480, 1440)

_SYMBOL_DIRECTION_KEY = ("symbol_canonical", "direction")


def anomaly_episodes(
    funding: DataFrame, *, abs_apy: float = EXTREME_APY, ticks: DataFrame | None = None
) -> DataFrame:
    """Find each series' maximal runs of consecutive extreme readings in the same direction.

    Time gaps do not split a run. The peak is the first occurrence of the most extreme reading.
    Pass ``ticks`` to reuse a precomputed ``get_apy_readings(funding)``.
    """
    ticks = get_apy_readings(funding) if ticks is None else ticks
    ticks_with_direction = ticks.withColumn(
        "direction", extreme_apy_direction("apy_norm", abs_apy)
    )
    peak = struct(F.abs("apy_norm"), -unix_micros("ts_utc"), "apy_norm", "ts_utc")
    is_extreme = col("direction") != 0
    runs = find_consecutive_runs(
        ticks_with_direction,
        SERIES_KEY,
        "ts_utc",
        ["direction"],
        maxima={"peak": peak},
        wanted_state=is_extreme,
    )
    return runs.select(
        *SERIES_KEY,
        "start_ts",
        "end_ts",
        col("ticks").alias("readings"),
        "direction",
        col("peak.apy_norm").alias("peak_apy"),
        col("peak.ts_utc").alias("peak_ts"),
    )


def anomaly_half_life(
    funding: DataFrame, *, abs_apy: float = EXTREME_APY, ticks: DataFrame | None = None
) -> DataFrame:
    """Return each episode with the seconds its APY took to decay from the peak to half of it.

    Observation continues past the episode, up to the first reading of the next one. If the APY has
    not halved by then, or the series ends, the duration is ``censored`` and only a lower bound.
    See ``anomaly_episodes`` for ``ticks``.
    """
    ticks = get_apy_readings(funding) if ticks is None else ticks
    episodes = anomaly_episodes(funding, abs_apy=abs_apy, ticks=ticks)
    ts, peak_ts = col("ts_utc"), col("peak_ts")
    has_halved = col("direction") * col("apy_norm") <= F.abs("peak_apy") / 2
    outcomes = (
        join_asof(ticks, episodes, SERIES_KEY, "ts_utc", "start_ts")
        .where(ts.isNull() | (ts > peak_ts))
        .groupBy(*episodes.columns)
        .agg(F.min(when(has_halved, ts)).alias("halved_ts"), F.max(ts).alias("last_ts"))
    )
    return outcomes.select(
        *episodes.columns,
        seconds_between(peak_ts, coalesce("halved_ts", "last_ts", peak_ts)).alias(
            "duration_s"
        ),
        col("halved_ts").isNull().alias("censored"),
    )


def half_life_survival(
    half_lives: DataFrame, horizons_min: Sequence[int] = SURVIVAL_HORIZONS_MIN
) -> DataFrame:
    """Estimate the Kaplan-Meier share of anomalies not yet halved, per venue and horizon.

    Censored episodes stay in the risk set for their observed duration, so unfinished anomalies
    are neither dropped nor treated as short-lived.
    """
    duration_cap_s = max(horizons_min) * 60.0 + 1
    duration = col("duration_s")
    event_counts = half_lives.groupBy(
        "exchange", least(duration, lit(duration_cap_s)).alias("duration_s")
    ).agg(count("*").alias("ended"), count_if(~col("censored")).alias("halved"))
    risk_table = with_running_aggregate(
        event_counts,
        "at_risk",
        F.sum,
        col("ended"),
        keys=["exchange"],
        order=[duration.desc()],
        slice_by=-floor(duration / 600),
    )
    within_horizon = duration <= col("horizon_min") * 60
    conditional_survival = 1 - col("halved") / col("at_risk")
    return (
        risk_table.withColumn("horizon_min", explode(lit(list(horizons_min))))
        .groupBy("exchange", "horizon_min")
        .agg(
            F.sum("ended").alias("episodes"),
            F.sum(when(within_horizon, col("halved")).otherwise(0)).alias("halved"),
            product(when(within_horizon, conditional_survival).otherwise(1.0)).alias(
                "survival"
            ),
        )
    )


def with_wave(episodes: DataFrame) -> DataFrame:
    """Add a ``wave`` struct with the ``start_ts`` and ``exchange`` of the wave's first episode.

    A wave is a group of transitively overlapping episodes with the same symbol and direction.
    """
    order_cols = ["start_ts", "exchange"]
    window_kwargs = {
        "keys": _SYMBOL_DIRECTION_KEY,
        "order": order_cols,
        "slice_by": get_slice_index("start_ts", DAY),
    }
    intervals = checkpointed(episodes)
    with_prev_max_end = with_running_aggregate(
        intervals, "reach", F.max, col("end_ts"), inclusive=False, **window_kwargs
    )
    is_wave_start = col("reach").isNull() | (col("start_ts") > col("reach"))
    wave_start = when(is_wave_start, struct(*order_cols))
    return with_running_aggregate(
        with_prev_max_end, "wave", F.max, wave_start, **window_kwargs
    ).drop("reach")


def anomaly_waves(episodes: DataFrame) -> DataFrame:
    """Aggregate overlapping episodes into one row per wave.

    ``first_venue`` is where the wave began. ``spread_delay_s`` is the time to reach a second venue.
    """
    wave_episodes = with_wave(
        episodes.select(
            *_SYMBOL_DIRECTION_KEY, "exchange", "start_ts", "end_ts", "peak_apy"
        )
    )
    per_venue = wave_episodes.groupBy(
        *_SYMBOL_DIRECTION_KEY, col("wave.start_ts").alias("wave"), "exchange"
    ).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        count("*").alias("episodes"),
        F.max(F.abs("peak_apy")).alias("peak_abs_apy"),
    )
    venue_starts = sort_array(collect_list(struct("start_ts", "exchange")))
    first = get(venue_starts, 0)
    second = get(venue_starts, 1)
    return (
        per_venue.groupBy(*_SYMBOL_DIRECTION_KEY, "wave")
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("episodes").alias("episodes"),
            count("*").alias("venues"),
            first.exchange.alias("first_venue"),
            F.max("peak_abs_apy").alias("peak_abs_apy"),
            seconds_between(first.start_ts, second.start_ts).alias("spread_delay_s"),
        )
        .withColumnRenamed("wave", "start_ts")
    )
