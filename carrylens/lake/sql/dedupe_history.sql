-- The times at which a series has more than one row, with the surviving row's values.
SELECT exchange, symbol_canonical, ts_utc, (sum(repeats) OVER tick)::BIGINT AS copies,
       count(*) OVER tick AS versions, funding_rate, volume_24h_usd, apy_norm
FROM (SELECT *, count(*) AS repeats FROM ${finite_rows} GROUP BY ALL)
WINDOW tick AS (PARTITION BY exchange, symbol_canonical, ts_utc)
QUALIFY copies > 1 AND row_number() OVER (
    tick ORDER BY funding_rate DESC, funding_interval_h DESC, predicted_rate DESC,
                  next_funding_ts DESC, mark_price DESC, index_price DESC, open_interest_usd DESC,
                  volume_24h_usd DESC, apy_norm DESC) = 1
