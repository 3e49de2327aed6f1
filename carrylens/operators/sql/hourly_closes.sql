-- The last reading of each series in each hour.
SELECT exchange, symbol_canonical, date_trunc('hour', ts_utc) AS hour_start,
       last(apy_norm ORDER BY ts_utc) AS apy_close
FROM ${readings}
GROUP BY ALL
