-- Each live spread with the hourly spreads of its pair, and whether its legs are anomalous.
WITH board AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM ${live_spread_board}),
closes AS ${hourly_closes},
anomalies AS ${anomaly_candidates},
past AS (
    SELECT symbol, s.apy_close - l.apy_close AS spread
    FROM board
    JOIN closes s ON s.symbol_canonical = symbol AND s.exchange = short_venue
    JOIN closes l ON l.symbol_canonical = symbol AND l.exchange = long_venue
                 AND l.hour_start = s.hour_start)
SELECT symbol, short_venue, long_venue, delta_apy_pct, count(spread) AS hours_compared,
       count(*) FILTER (spread >= 0.5) AS hours_wide, median(spread) AS median_delta_apy,
       count(s.exchange) > 0 AS short_anomalous, count(l.exchange) > 0 AS long_anomalous
FROM board
LEFT JOIN past USING (symbol)
LEFT JOIN anomalies s ON s.symbol_canonical = symbol AND s.exchange = short_venue
LEFT JOIN anomalies l ON l.symbol_canonical = symbol AND l.exchange = long_venue
GROUP BY line, symbol, short_venue, long_venue, delta_apy_pct
ORDER BY line
