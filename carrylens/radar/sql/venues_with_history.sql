-- When each venue first and last reported each symbol.
SELECT symbol_canonical, exchange, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts
FROM ${stored_rows}
GROUP BY ALL
ORDER BY symbol_canonical, exchange
