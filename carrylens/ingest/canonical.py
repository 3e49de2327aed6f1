"""The single source of truth for mapping venue fields to the twelve canonical funding columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, timestamp_millis, when

from carrylens.functions.carry import annualize_rate, open_interest_usd
from carrylens.functions.clock import is_plausible_millis
from carrylens.functions.intervals import interval_or_fallback
from carrylens.functions.numbers import finite_or_null, is_finite, null_if_zero


def is_usable_rate() -> Column:
    """Check that a rate record has a non-null symbol and a finite rate. A rate of 0 is valid."""
    return col("symbol").isNotNull() & is_finite("funding_rate")


def liquidity_columns() -> list[Column]:
    """Return open interest and 24-hour volume in USD, assuming quote currencies are worth 1 USD."""
    open_interest = open_interest_usd(
        "open_interest_value", "open_interest_amount", "mark_price"
    )
    return [
        open_interest.alias("open_interest_usd"),
        finite_or_null("quote_volume").alias("volume_24h_usd"),
    ]


def to_canonical_rows(records: DataFrame) -> DataFrame:
    """Convert usable rate records to canonical funding rows.

    ``records`` must have the columns of all three raw feeds, with ``stated_interval_h`` in place
    of ``info``.
    """
    interval = interval_or_fallback("stated_interval_h")
    predicted_rate = coalesce(
        null_if_zero(finite_or_null("next_funding_rate")),
        finite_or_null("predicted_rate"),
    )
    payout_ms = coalesce(null_if_zero("funding_timestamp"), "next_funding_timestamp")
    valid_payout_ms = when(is_plausible_millis(payout_ms), payout_ms)
    return records.where(is_usable_rate()).select(
        timestamp_millis("poll_ts_ms").alias("ts_utc"),
        "exchange",
        col("symbol").alias("symbol_canonical"),
        "funding_rate",
        interval.alias("funding_interval_h"),
        predicted_rate.alias("predicted_rate"),
        timestamp_millis(valid_payout_ms.cast("bigint")).alias("next_funding_ts"),
        finite_or_null("mark_price").alias("mark_price"),
        finite_or_null("index_price").alias("index_price"),
        *liquidity_columns(),
        annualize_rate("funding_rate", interval).alias("apy_norm"),
    )
