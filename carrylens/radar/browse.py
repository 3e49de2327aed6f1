"""Symbol lookups over the full funding history, with no freshness filter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from carrylens.functions.numbers import finite_or_null
from carrylens.operators.skew import sort_salted


def symbol_history(
    funding: DataFrame, symbol: str | None, venues: Sequence[str]
) -> DataFrame:
    """Return all rows for a symbol on the given venues, sorted by time for charting."""
    is_selected = (col("symbol_canonical") == symbol) & col("exchange").isin(
        list(venues)
    )
    chart_df = funding.where(is_selected).select(
        "ts_utc",
        "exchange",
        finite_or_null("apy_norm").alias("apy_norm"),
        finite_or_null("funding_rate").alias("funding_rate"),
        (finite_or_null("apy_norm") * 100).alias("apy_pct"),
    )
    return sort_salted(chart_df, "ts_utc", "exchange")


def get_most_frequent_symbol(funding: DataFrame) -> str | None:
    """Return the symbol with the most rows, breaking ties by name, or None if there are no rows."""
    counts_df = funding.groupBy("symbol_canonical").count()
    top_row = counts_df.orderBy(desc("count"), "symbol_canonical").first()
    return top_row.symbol_canonical if top_row else None


def venues_with_history(funding: DataFrame, symbol: str | None = None) -> DataFrame:
    """Return the first and last timestamps per symbol and venue, optionally for one symbol."""
    filtered_df = (
        funding if symbol is None else funding.where(col("symbol_canonical") == symbol)
    )
    return (
        filtered_df.groupBy("symbol_canonical", "exchange")
        .agg(F.min("ts_utc").alias("first_ts"), F.max("ts_utc").alias("last_ts"))
        .orderBy("symbol_canonical", "exchange")
    )
