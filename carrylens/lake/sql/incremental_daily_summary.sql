-- Counts, extremes, mean and last APY of each series and day.
SELECT ts_utc::DATE AS utc_day, exchange, symbol_canonical, count(*) AS observations,
       count(*) FILTER (abs(apy_norm) >= 0.5) AS anomalous,
       min(apy_norm) AS apy_min, max(apy_norm) AS apy_max, avg(abs(apy_norm)) AS abs_apy_mean,
       max(ts_utc) AS last_ts, last(apy_norm ORDER BY ts_utc, apy_norm) AS apy_last
FROM ${stored_rows}
WHERE isfinite(apy_norm)
GROUP BY ALL
