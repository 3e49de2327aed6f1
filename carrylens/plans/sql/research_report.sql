-- Freshness, anomalies and breakeven legs per venue that has rows or is enabled.
WITH ranked AS ${breakeven_epochs}
SELECT v.exchange, coalesce(rows_total, 0) AS rows_total, lag_minutes,
       (SELECT count(*) FROM ${anomaly_candidates} a WHERE a.exchange = v.exchange) AS anomalies,
       (SELECT count(*) FROM ranked WHERE short_venue = v.exchange) AS short_legs,
       (SELECT count(*) FROM ranked WHERE long_venue = v.exchange) AS long_legs,
       (SELECT min(breakeven_epochs) FROM ranked WHERE v.exchange IN (short_venue, long_venue))
           AS best_breakeven_epochs
FROM (SELECT exchange FROM funding UNION SELECT exchange FROM venues WHERE enabled) v
LEFT JOIN ${freshness_by_exchange} f ON f.exchange = v.exchange
