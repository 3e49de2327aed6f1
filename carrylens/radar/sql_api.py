"""SQL API for the radar: parameterized table functions that can be joined like tables.

``register_sql`` adds the following to the session::

    funding                                                         -- view
    freshness_by_exchange                                           -- view
    latest_funding(max_age_min)
    anomaly_candidates(abs_apy, min_vol, persist_n, max_age_min)
    cross_exchange_delta(max_age_min)
    breakeven_epochs(taker_fee_total, basis_cost, max_age_min)

Spark inlines each call, so arguments become constants and queries get the same partition and
column pruning as the DataFrame functions of the same names.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carrylens.config import MAX_AGE_MIN, AnomalyRule, TradingCosts
from carrylens.functions.clock import resolve_now
from carrylens.health.collectors import freshness_by_exchange
from carrylens.operators.series import filter_finite_apy
from carrylens.schema import FUNDING_SCHEMA, QUOTE_COLUMNS
from carrylens.sources.days import DAY_PARTITION_SCHEMA

_COLUMNS_SQL = ", ".join(FUNDING_SCHEMA.names)
_NEWEST_FIRST_SQL = ", ".join(f"{name} DESC" for name in ("ts_utc", *QUOTE_COLUMNS))

# These subqueries are shared as SQL strings because Spark plans a call from one table function
# to another as a lateral join. {is_fresh} is substituted at registration, based on ``now``.
_RANKED_ROWS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY exchange, symbol_canonical
                                 ORDER BY {_NEWEST_FIRST_SQL}) AS recency
    FROM usable_funding
    WHERE {{is_fresh}}"""

_WIDEST_PAIRS_SQL = f"""
    SELECT symbol_canonical,
           min_by(leg, struct(-leg.apy_norm, leg.exchange)) AS short,
           min_by(leg, struct(leg.apy_norm, leg.exchange)) AS long
    FROM (SELECT symbol_canonical,
                 struct(exchange, apy_norm, funding_interval_h AS hours,
                        try_divide(funding_rate, funding_interval_h) AS hourly_rate) AS leg
          FROM ({_RANKED_ROWS_SQL})
          WHERE recency = 1)
    GROUP BY symbol_canonical
    HAVING count(*) > 1"""

_TABLE_FUNCTIONS = {
    "latest_funding(max_age_min DOUBLE)": f"""
        SELECT {_COLUMNS_SQL} FROM ({_RANKED_ROWS_SQL}) WHERE recency = 1""",
    "anomaly_candidates(abs_apy DOUBLE, min_vol DOUBLE, persist_n INT, max_age_min DOUBLE)": f"""
        SELECT {_COLUMNS_SQL}
        FROM (SELECT *, count_if(abs(apy_norm) >= abs_apy AND nvl(volume_24h_usd, 0) >= min_vol)
                            OVER (PARTITION BY exchange, symbol_canonical) AS passing
              FROM ({_RANKED_ROWS_SQL})
              WHERE recency <= persist_n)
        WHERE recency = 1 AND passing = persist_n
        ORDER BY abs(apy_norm) DESC, exchange, symbol_canonical""",
    "cross_exchange_delta(max_age_min DOUBLE)": f"""
        SELECT symbol_canonical, short.exchange AS venue_max, long.exchange AS venue_min,
               short.apy_norm AS apy_max, long.apy_norm AS apy_min,
               short.apy_norm - long.apy_norm AS delta_apy
        FROM ({_WIDEST_PAIRS_SQL})
        ORDER BY delta_apy DESC, symbol_canonical""",
    "breakeven_epochs(taker_fee_total DOUBLE, basis_cost DOUBLE, max_age_min DOUBLE)": f"""
        SELECT *, try_divide(taker_fee_total + basis_cost, epoch_yield) AS breakeven_epochs
        FROM (SELECT symbol_canonical, short.exchange AS short_venue, long.exchange AS long_venue,
                     (short.hourly_rate - long.hourly_rate) * least(short.hours, long.hours)
                         AS epoch_yield,
                     least(short.hours, long.hours) AS binding_interval_h
              FROM ({_WIDEST_PAIRS_SQL}))
        WHERE epoch_yield > 0
        ORDER BY breakeven_epochs, symbol_canonical""",
}

ANOMALOUS_PAIRS_SQL = """
    WITH anomalous AS (
        SELECT symbol_canonical, collect_set(exchange) AS venues
        FROM anomaly_candidates(:abs_apy, :min_vol, :persist_n, :max_age_min)
        GROUP BY symbol_canonical)
    SELECT symbol_canonical, short_venue, long_venue, delta_apy, breakeven_epochs,
           array_contains(venues, short_venue) AS short_anomalous,
           array_contains(venues, long_venue) AS long_anomalous
    FROM breakeven_epochs(:taker_fee_total, :basis_cost, :max_age_min)
    JOIN cross_exchange_delta(:max_age_min) USING (symbol_canonical)
    JOIN anomalous USING (symbol_canonical)
    WHERE arrays_overlap(venues, array(short_venue, long_venue))
    ORDER BY breakeven_epochs, symbol_canonical
"""


def _build_freshness_predicate(now: datetime | None, partitioned: bool) -> str:
    now_sql = (
        "current_timestamp()" if now is None else f"TIMESTAMP_LTZ '{resolve_now(now)}'"
    )
    cutoff_micros = f"unix_micros({now_sql}) - bigint(round(max_age_min * 60e6))"
    conditions = [f"ts_utc >= timestamp_micros({cutoff_micros})"]
    if now is not None:
        conditions.append(f"ts_utc <= {now_sql}")
    if partitioned:
        cutoff_date = f"date_from_unix_date(int(floor(({cutoff_micros}) / 86400e6)))"
        conditions.append(f"make_date(year, month, day) >= {cutoff_date}")
    return " AND ".join(conditions)


def register_sql(funding: DataFrame, *, now: datetime | None = None) -> None:
    """Create or replace the temporary views and table functions over ``funding``.

    If ``now`` is omitted, each statement uses the current timestamp at execution.
    """
    partition_cols = [
        name for name in DAY_PARTITION_SCHEMA.names if name in funding.columns
    ]
    funding.createOrReplaceTempView("funding")
    filter_finite_apy(funding, keep=partition_cols).createOrReplaceTempView(
        "usable_funding"
    )
    freshness_by_exchange(funding, now=now).createOrReplaceTempView(
        "freshness_by_exchange"
    )
    is_fresh = _build_freshness_predicate(
        now, partitioned=partition_cols == DAY_PARTITION_SCHEMA.names
    )
    for signature, body in _TABLE_FUNCTIONS.items():
        funding.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE "
            f"RETURN {body.format(is_fresh=is_fresh)}"
        )


def anomalous_pairs(
    spark: SparkSession,
    rule: AnomalyRule = AnomalyRule(),
    costs: TradingCosts = TradingCosts(),
    *,
    max_age_min: float = MAX_AGE_MIN,
) -> DataFrame:
    """Return breakeven pairs with a persistent anomaly on either leg. Requires ``register_sql``."""
    query_params = {
        "abs_apy": float(rule.abs_apy),
        "min_vol": float(rule.min_volume_usd),
        "persist_n": rule.persistence,
        "taker_fee_total": costs.taker_fee * 4.0,
        "basis_cost": costs.basis_bps / 10_000,
        "max_age_min": float(max_age_min),
    }
    return spark.sql(ANOMALOUS_PAIRS_SQL, args=query_params)
