-- Quick, anomaly-backed pairs in the history as it is after the feeds' new ticks were added.
WITH before AS ${stored_rows},
funding AS (
    SELECT * FROM before
    UNION ALL
    SELECT * FROM ${canonicalize_feeds} fetched
    WHERE exchange IN (SELECT exchange FROM venues WHERE enabled)
      AND NOT EXISTS (SELECT 1 FROM (SELECT exchange, max(ts_utc) AS mark FROM before GROUP BY 1) m
                      WHERE m.exchange = fetched.exchange AND m.mark >= fetched.ts_utc)),
anomalies AS ${anomaly_candidates}
SELECT p.symbol_canonical, short_venue, long_venue, total_cost, breakeven_epochs,
       s.exchange IS NOT NULL AS short_anomalous, l.exchange IS NOT NULL AS long_anomalous,
       ${newest_tick} AS alert_ts
FROM ${breakeven_with_costs} p
LEFT JOIN anomalies s ON s.symbol_canonical = p.symbol_canonical AND s.exchange = short_venue
LEFT JOIN anomalies l ON l.symbol_canonical = p.symbol_canonical AND l.exchange = long_venue
WHERE breakeven_epochs <= 3 AND (short_anomalous OR long_anomalous)
