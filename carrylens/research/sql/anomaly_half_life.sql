-- The time from each episode's peak to the first reading at half of it or less.
WITH episodes AS (
    SELECT *, lead(start_ts, 1, TIMESTAMP 'infinity') OVER (
               PARTITION BY exchange, symbol_canonical ORDER BY start_ts) AS next_start
    FROM ${anomaly_episodes}),
searched AS (
    SELECT e.* EXCLUDE (next_start), max(r.ts_utc) AS last_ts,
           min(r.ts_utc) FILTER (direction * r.apy_norm <= abs(peak_apy) / 2) AS halved_ts
    FROM episodes e
    LEFT JOIN ${readings} r ON r.exchange = e.exchange AND r.symbol_canonical = e.symbol_canonical
                           AND r.ts_utc > peak_ts AND r.ts_utc <= next_start
    GROUP BY ALL)
SELECT * EXCLUDE (last_ts, halved_ts),
       epoch(coalesce(halved_ts, last_ts, peak_ts) - peak_ts) AS duration_s,
       halved_ts IS NULL AS censored
FROM searched
