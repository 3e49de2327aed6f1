"""Cross-venue spreads in hourly APY closes, with their frequency and duration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    max_by,
    size,
)

from carrylens.config import EXTREME_APY, WIDE_SPREAD_APY
from carrylens.functions.clock import HOUR, steps_since_unix_epoch
from carrylens.functions.numbers import median_of_sorted
from carrylens.operators.frames import materialize
from carrylens.operators.pairs import (
    VENUE_PAIR,
    join_across_venues,
    select_widest_pairs,
)
from carrylens.operators.series import lead_one_hour, get_hourly_closes
from carrylens.schema import SERIES_KEY

SYMBOL_HOUR_KEY = ["hour_start", "symbol_canonical"]


def localized_anomalies(
    funding: DataFrame, *, abs_apy: float = EXTREME_APY, min_peers: int = 2
) -> DataFrame:
    """Find extreme closes that are also far from the median of the symbol's other venues.

    Unlike a market-wide move, these anomalies can be hedged on another venue.
    """
    rank_window = Window.partitionBy(*SYMBOL_HOUR_KEY).orderBy("apy_close")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_closes = get_hourly_closes(funding).withColumns(
        {
            "closes": collect_list("apy_close").over(full_window),
            "own_index": F.row_number().over(rank_window) - 1,
        }
    )
    return (
        ranked_closes.where(
            (size("closes") > min_peers) & (F.abs("apy_close") >= abs_apy)
        )
        .select(
            *SERIES_KEY,
            "hour_start",
            "apy_close",
            (size("closes") - 1).cast("bigint").alias("peers"),
            median_of_sorted(col("closes"), skip=col("own_index")).alias(
                "peer_median_apy"
            ),
        )
        .withColumn("excess_apy", col("apy_close") - col("peer_median_apy"))
        .where(F.abs("excess_apy") >= abs_apy)
    )


def spread_lifetimes(
    funding: DataFrame, *, min_delta_apy: float = WIDE_SPREAD_APY
) -> DataFrame:
    """Return each run of consecutive hours with a cross-venue spread of at least ``min_delta_apy``.

    ``closed`` is true if the spread was observed to narrow, and false if its data ran out first.
    """
    closes = get_hourly_closes(funding).withColumn(
        "goes_on", lead_one_hour("apy_close").isNotNull()
    )

    # A close can only be a leg if it is far enough from the hour's opposite extreme. Filtering on
    # this prunes most venues and hours before the self-join.
    close = col("apy_close")
    symbol_hour_window = Window.partitionBy(*SYMBOL_HOUR_KEY)
    candidates = closes.withColumns(
        {
            "can_short": close - F.min(close).over(symbol_hour_window) >= min_delta_apy,
            "can_long": F.max(close).over(symbol_hour_window) - close >= min_delta_apy,
        }
    )
    short, long = col("short"), col("long")
    wide_spreads = (
        join_across_venues(
            SYMBOL_HOUR_KEY,
            short=candidates.where("can_short"),
            long=candidates.where("can_long"),
        )
        .select(
            *SYMBOL_HOUR_KEY,
            short.exchange.alias("short_venue"),
            long.exchange.alias("long_venue"),
            (short.apy_close - long.apy_close).alias("delta_apy"),
            (short.goes_on & long.goes_on).alias("both_go_on"),
        )
        .where(col("delta_apy") >= min_delta_apy)
    )

    pair_key = ["symbol_canonical", *VENUE_PAIR]
    row_number = F.row_number().over(
        Window.partitionBy(*pair_key).orderBy("hour_start")
    )
    return (
        wide_spreads.withColumn(
            "run", steps_since_unix_epoch("hour_start", HOUR) - row_number
        )
        .groupBy(*pair_key, "run")
        .agg(
            F.min("hour_start").alias("start_hour"),
            count("*").alias("wide_hours"),
            F.max("delta_apy").alias("peak_delta_apy"),
            avg("delta_apy").alias("mean_delta_apy"),
            max_by("both_go_on", "hour_start").alias("closed"),
        )
        .drop("run")
    )


def venue_pair_leaderboard(
    funding: DataFrame, *, min_delta_apy: float = WIDE_SPREAD_APY
) -> DataFrame:
    """Rank venue pairs by how often they had a symbol's widest spread, for capital allocation."""
    short, long = col("short"), col("long")
    delta_apy = short.apy_close - long.apy_close
    leaderboard = materialize(
        select_widest_pairs(
            get_hourly_closes(funding), SYMBOL_HOUR_KEY, apy="apy_close"
        )
        .where(delta_apy >= min_delta_apy)
        .groupBy(short.exchange.alias("short_venue"), long.exchange.alias("long_venue"))
        .agg(
            count("*").alias("wins"),
            count_distinct("symbol_canonical").alias("symbols"),
            avg(delta_apy).alias("mean_delta_apy"),
            F.max(delta_apy).alias("max_delta_apy"),
        )
    )
    win_share = col("wins") / leaderboard.agg(F.sum("wins")).scalar()
    return leaderboard.withColumn("win_share", win_share).orderBy(
        desc("wins"), *VENUE_PAIR
    )
