-- Series last seen more than five minutes ago, and whether their venue went on without them.
SELECT *, if(last_ts >= venue_last_ts - INTERVAL 5 MINUTE, 'venue_silent', 'delisted') AS cause,
       epoch(${newest_tick} - last_ts) AS age_s
FROM (SELECT exchange, symbol_canonical, max(ts_utc) AS last_ts,
             max(max(ts_utc)) OVER (PARTITION BY exchange) AS venue_last_ts
      FROM ${stored_rows} GROUP BY exchange, symbol_canonical)
WHERE last_ts < ${newest_tick} - INTERVAL 5 MINUTE
