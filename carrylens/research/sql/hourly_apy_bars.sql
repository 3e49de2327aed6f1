-- Hourly bars of each series' readings.
WITH timed AS (
    SELECT *, date_trunc('hour', ts_utc) AS hour_start,
           epoch(least(lead(ts_utc) OVER (PARTITION BY exchange, symbol_canonical ORDER BY ts_utc),
                       hour_start + INTERVAL 1 HOUR) - ts_utc) AS held
    FROM ${readings})
SELECT exchange, symbol_canonical, hour_start, count(*) AS readings,
       first(apy_norm ORDER BY ts_utc) AS apy_open, max(apy_norm) AS apy_high,
       min(apy_norm) AS apy_low, last(apy_norm ORDER BY ts_utc) AS apy_close,
       sum(apy_norm * held) / sum(held) AS apy_time_weighted
FROM timed
GROUP BY ALL
