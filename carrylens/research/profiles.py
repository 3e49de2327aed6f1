"""Series profiling: hourly bars, APY quantiles, mean reversion and clustering."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    log,
    max_by,
    min_by,
    percentile_approx,
    regr_intercept,
    regr_slope,
    stddev_pop,
    when,
)

from carrylens.config import EXTREME_APY
from carrylens.functions.clock import (
    HOUR,
    floor_timestamp,
    seconds_between,
    shift_timestamp,
)
from carrylens.functions.numbers import is_finite
from carrylens.operators.series import (
    lead_one_hour,
    get_hourly_closes,
    get_apy_readings,
)
from carrylens.schema import SERIES_KEY
from carrylens.session import checkpointed

# Outside these slope bounds a series is noise or a random walk, with no meaningful half-life.
_MEAN_REVERSION_SLOPE_BOUNDS = (0.001, 0.999)


def hourly_apy_bars(funding: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and time-weighted mean APY per series and UTC hour.

    Each reading is weighted by the time until the next reading or the end of its hour, so a burst
    of ticks doesn't bias the mean.
    """
    bar_key = ["hour_start", *SERIES_KEY]
    next_ts = lead("ts_utc").over(Window.partitionBy(*bar_key).orderBy("ts_utc"))
    duration_s = seconds_between(
        "ts_utc", coalesce(next_ts, shift_timestamp("hour_start", HOUR))
    )
    apy = col("apy_norm")
    return (
        get_apy_readings(funding)
        .withColumn("hour_start", floor_timestamp("ts_utc", HOUR))
        .withColumn("held_s", duration_s)
        .groupBy(*SERIES_KEY, "hour_start")
        .agg(
            count("*").alias("readings"),
            min_by(apy, "ts_utc").alias("apy_open"),
            F.max(apy).alias("apy_high"),
            F.min(apy).alias("apy_low"),
            max_by(apy, "ts_utc").alias("apy_close"),
            (F.sum(apy * col("held_s")) / F.sum("held_s")).alias("apy_time_weighted"),
        )
    )


def approx_apy_quantiles(
    funding: DataFrame, *, abs_apy: float = EXTREME_APY, accuracy: int = 5_000
) -> DataFrame:
    """Estimate absolute APY quantiles per venue and interval to calibrate the anomaly threshold.

    Counts are exact; quantiles have a relative rank error of at most 1 / ``accuracy``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
    apy_magnitude = F.abs("apy_norm")
    estimates = percentile_approx(apy_magnitude, list(quantiles.values()), accuracy)
    return (
        funding.where(is_finite("apy_norm"))
        .groupBy("exchange", "funding_interval_h")
        .agg(
            count("*").alias("observations"),
            count_if(apy_magnitude >= abs_apy).alias("anomalous"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def mean_reversion_fit(funding: DataFrame, *, min_samples: int = 12) -> DataFrame:
    """Fit an AR(1) model to each series' hourly closes, using only consecutive hours.

    The half-life and long-run mean are null unless the series is mean-reverting.
    """
    x, y = col("apy_close"), col("next_close")
    fits = (
        get_hourly_closes(funding)
        .withColumn("next_close", lead_one_hour("apy_close"))
        .where(y.isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("samples"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            (F.min(x) < F.max(x)).alias("varies"),
        )
        .where(col("varies") & (col("samples") >= min_samples))
    )
    slope = col("slope")
    is_mean_reverting = (slope > _MEAN_REVERSION_SLOPE_BOUNDS[0]) & (
        slope < _MEAN_REVERSION_SLOPE_BOUNDS[1]
    )
    return fits.drop("varies").withColumns(
        {
            "half_life_h": when(is_mean_reverting, math.log(0.5) / log(slope)),
            "long_run_apy": when(is_mean_reverting, col("intercept") / (1 - slope)),
        }
    )


def series_behavior_clusters(
    funding: DataFrame,
    *,
    clusters: int = 5,
    min_closes: int = 12,
    abs_apy: float = EXTREME_APY,
    seed: int = 0,
) -> DataFrame:
    """Cluster series with k-means on the magnitude, sign and volatility of their hourly closes.

    Features are scaled to unit variance first so that they carry equal weight.
    """
    close = col("apy_close")
    features = {
        "anomalous_share": avg((F.abs(close) >= abs_apy).cast("int")),
        "negative_share": avg((close < 0).cast("int")),
        "mean_abs_apy": avg(F.abs(close)),
        "stddev_apy": stddev_pop(close),
    }
    profiles = checkpointed(
        get_hourly_closes(funding)
        .groupBy(*SERIES_KEY)
        .agg(
            *[expr.alias(name) for name, expr in features.items()],
            count("*").alias("closes"),
        )
        .where(col("closes") >= min_closes)
        .drop("closes")
    )

    # Round so that scaling doesn't amplify floating-point noise in a constant feature.
    rounded_features = array(*[F.round(name, 9) for name in features])
    if len(profiles.select(rounded_features).distinct().take(2)) < 2:
        return profiles.withColumn("cluster_id", lit(0))
    vectors = profiles.withColumn("raw", array_to_vector(rounded_features))
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    )
    return kmeans.fit(scaled).transform(scaled).select(*profiles.columns, "cluster_id")
