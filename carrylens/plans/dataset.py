"""Research dataset with one record per anomaly, combining the results of four analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when, xxhash64

from carrylens.config import Config
from carrylens.functions.carry import basis_bps, extreme_apy_direction
from carrylens.functions.clock import MICROSECOND, seconds_between, shift_timestamp
from carrylens.functions.numbers import is_finite
from carrylens.operators.frames import union_by_name
from carrylens.operators.sequences import join_asof
from carrylens.research.episodes import anomaly_half_life, with_wave
from carrylens.research.payouts import post_payout_reversion
from carrylens.schema import SERIES_KEY
from carrylens.session import checkpointed, new_work_dir
from carrylens.sources.history import History
from carrylens.sources.table import save


def write_anomaly_dataset(spark: SparkSession, config: Config) -> DataFrame:
    """Rebuild and overwrite the ``research/anomalies`` table from the full history; return it."""
    funding = History(spark, config.history_dir).read()
    dataset_df = build_anomaly_dataset(funding, abs_apy=config.anomaly.abs_apy)
    return save(dataset_df, config.path("research/anomalies"))


def build_anomaly_dataset(funding: DataFrame, *, abs_apy: float) -> DataFrame:
    """Compute each episode's half-life, delay within its wave, mean basis and payout statistics."""
    readings_df = save(
        _get_readings_with_basis(funding, abs_apy),
        new_work_dir(funding.sparkSession, "ticks"),
    )
    ticks_df = readings_df.select("ts_utc", *SERIES_KEY, "apy_norm")
    wave = col("wave")
    episodes_df = checkpointed(
        with_wave(anomaly_half_life(funding, abs_apy=abs_apy, ticks=ticks_df)).select(
            *SERIES_KEY,
            "start_ts",
            "end_ts",
            "peak_apy",
            "duration_s",
            "censored",
            wave.exchange.alias("first_venue"),
            seconds_between(wave.start_ts, "start_ts").alias("wave_delay_s"),
        )
    )
    basis_df = readings_df.where(col("basis_rows") > 0).drop("apy_norm")
    reversions_df = post_payout_reversion(funding, abs_apy=abs_apy, ticks=ticks_df)
    payouts_df = reversions_df.where("anomalous").select(
        *SERIES_KEY, col("before_ts").alias("ts_utc"), "payout_ts", "reverted_share"
    )

    # The as-of join is strict, so shift by a microsecond to include rows at an episode's start.
    facts_df = union_by_name([basis_df, payouts_df]).withColumn(
        "just_after", shift_timestamp("ts_utc", MICROSECOND)
    )
    return (
        join_asof(facts_df, episodes_df, SERIES_KEY, "just_after", "start_ts")
        .where(col("ts_utc").isNull() | (col("ts_utc") <= col("end_ts")))
        .groupBy(*episodes_df.columns)
        .agg(
            try_divide(F.sum("basis_sum"), F.sum("basis_rows")).alias("mean_basis_bps"),
            count("payout_ts").alias("payouts"),
            avg("reverted_share").alias("mean_reverted_share"),
        )
    )


def _get_readings_with_basis(funding: DataFrame, abs_apy: float) -> DataFrame:
    """Return the APY readings shared by all analyses, with basis totals for those in an episode.

    A reading is in an episode if its APY is extreme. Sorting by series and time improves
    compression, both in files and in later shuffles.
    """
    basis = basis_bps("mark_price", "index_price")
    in_episode = extreme_apy_direction(F.max("apy_norm"), abs_apy) != 0
    return (
        funding.where(is_finite("apy_norm"))
        .groupBy("ts_utc", *SERIES_KEY)
        .agg(
            when(in_episode, F.sum(basis)).alias("basis_sum"),
            when(in_episode, count(basis)).alias("basis_rows"),
            F.max("apy_norm").alias("apy_norm"),
        )
        .sortWithinPartitions(xxhash64(*SERIES_KEY), "ts_utc")
    )
