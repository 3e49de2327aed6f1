-- Runs of a venue's ticks without a pause of more than five minutes.
SELECT exchange, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts, sum(size)::BIGINT AS rows_total,
       max(ts_utc) + INTERVAL 5 MINUTE >= ${newest_tick} AS alive
FROM (SELECT *, count(*) FILTER (next_ts > ts_utc + INTERVAL 5 MINUTE) OVER (
                    PARTITION BY exchange ORDER BY ts_utc DESC) AS outages_ahead
      FROM ${venue_ticks})
GROUP BY exchange, outages_ahead
