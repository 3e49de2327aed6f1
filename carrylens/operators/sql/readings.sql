-- The greatest finite APY of each series at each of its times.
SELECT exchange, symbol_canonical, ts_utc, max(apy_norm) AS apy_norm
FROM ${stored_rows}
WHERE isfinite(apy_norm)
GROUP BY ALL
