"""Select the symbols to poll on each venue. Venues with no batch endpoint are polled per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    timestamp_millis,
    try_divide,
    when,
)

from carrylens.functions.payloads import (
    as_string,
    build_object_schema,
    is_true,
    parse_json_object,
)
from carrylens.operators.frames import with_columns_no_pushdown
from carrylens.operators.skew import join_lookup
from carrylens.schema import FEED_KEY
from carrylens.session import checkpointed

SETTLEMENT_CURRENCY = "USDT"
BATCH, PER_SYMBOL = "batch", "per_symbol"

_MARKET_SCHEMA = build_object_schema(
    symbol="variant",
    swap="variant",
    linear="variant",
    settle="string",
    active="variant",
)


def get_eligible_markets(markets: DataFrame) -> DataFrame:
    """Return the distinct active linear USDT swaps in each venue's catalog.

    A missing ``active`` field is treated as active; an explicit null is treated as inactive.
    """
    market = col("description")
    is_eligible = (
        is_true(market.swap)
        & is_true(market.linear)
        & (market.settle == SETTLEMENT_CURRENCY)
        & (market.active.isNull() | is_true(market.active))
    )
    return (
        with_columns_no_pushdown(
            markets, description=parse_json_object("market", _MARKET_SCHEMA)
        )
        .where(is_eligible)
        .select("exchange", as_string(market.symbol).alias("symbol"))
        .where(col("symbol").isNotNull())
        .distinct()
    )


def _filter_by_route(df: DataFrame, venues: DataFrame, route: str) -> DataFrame:
    """Keep rows from enabled venues that use ``route``. The batch route takes precedence."""
    venue_route = when(col("has_batch_rates"), BATCH).when(
        col("has_single_rate"), PER_SYMBOL
    )
    return df.join(
        venues.where(col("enabled") & (venue_route == route)), "exchange", "left_semi"
    )


def _get_polled_swaps(venues: DataFrame, markets: DataFrame) -> DataFrame:
    eligible_markets = get_eligible_markets(
        _filter_by_route(markets, venues, PER_SYMBOL)
    )
    return eligible_markets.withColumnRenamed("symbol", "symbol_key")


def route_rates(rates: DataFrame, venues: DataFrame, markets: DataFrame) -> DataFrame:
    """Filter rate records by their venue's polling route and add a ``route`` column.

    Keeps all records for batch venues, eligible swaps for per-symbol venues, and none for others.
    """
    batch_rates = _filter_by_route(rates, venues, BATCH).withColumn("route", lit(BATCH))
    per_symbol_rates = join_lookup(
        _filter_by_route(rates, venues, PER_SYMBOL).withColumn(
            "route", lit(PER_SYMBOL)
        ),
        checkpointed(_get_polled_swaps(venues, markets)),
        ["exchange", "symbol_key"],
        "left_semi",
    )
    return batch_rates.unionByName(per_symbol_rates).select(*rates.columns, "route")


def per_symbol_fetch_coverage(
    rates: DataFrame, venues: DataFrame, markets: DataFrame
) -> DataFrame:
    """Compute each individually polled swap's fetch success rate across its venue's ticks."""
    responses = _filter_by_route(rates.select(*FEED_KEY), venues, PER_SYMBOL).distinct()
    attempts = responses.groupBy("exchange").agg(
        count_distinct("poll_ts_ms").alias("ticks_attempted")
    )
    successes = responses.groupBy("exchange", "symbol_key").agg(
        count("*").alias("ticks_ok"),
        timestamp_millis(F.max("poll_ts_ms")).alias("last_ok_ts"),
    )
    return (
        _get_polled_swaps(venues, markets)
        .join(successes, ["exchange", "symbol_key"], "left")
        .join(attempts, "exchange", "left")
        .fillna(0, ["ticks_attempted", "ticks_ok"])
        .select(
            "exchange",
            col("symbol_key").alias("symbol"),
            "ticks_attempted",
            "ticks_ok",
            "last_ok_ts",
            try_divide("ticks_ok", "ticks_attempted").alias("ok_share"),
        )
    )
