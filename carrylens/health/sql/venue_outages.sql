-- Ticks followed by more than five minutes of silence.
SELECT * FROM (
    SELECT exchange, ts_utc AS last_tick, next_ts AS resumed_at,
           epoch(coalesce(next_ts, ${newest_tick}) - ts_utc) AS silent_s, symbols AS symbols_before
    FROM ${venue_ticks})
WHERE silent_s > 300
