-- All rows of the most reported symbol on the enabled venues.
SELECT ts_utc, exchange, apy_norm, funding_rate, apy_norm * 100 AS apy_pct
FROM ${finite_rows}
WHERE exchange IN (SELECT exchange FROM venues WHERE enabled)
  AND symbol_canonical = (SELECT symbol_canonical FROM funding GROUP BY 1
                          ORDER BY count(*) DESC, 1 LIMIT 1)
ORDER BY ts_utc, exchange
