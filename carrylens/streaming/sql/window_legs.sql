-- The newest row of each series in each five-minute window.
SELECT DISTINCT ON (window_start, exchange, symbol_canonical)
       *, time_bucket(INTERVAL 5 MINUTE, ts_utc) AS window_start
FROM ${numbered_rows}
ORDER BY place DESC
