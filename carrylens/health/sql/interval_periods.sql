-- Runs of one funding interval, each linked to its neighbours.
WITH ticks AS (
    SELECT exchange, symbol_canonical, ts_utc, max(funding_interval_h) AS funding_interval_h
    FROM ${stored_rows} GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY exchange, symbol_canonical ORDER BY ts_utc)
              - row_number() OVER (PARTITION BY exchange, symbol_canonical, funding_interval_h
                                   ORDER BY ts_utc) AS island
    FROM ticks)
SELECT exchange, symbol_canonical, min(ts_utc) AS valid_from,
       lead(min(ts_utc)) OVER series AS valid_to,
       funding_interval_h, lag(funding_interval_h) OVER series AS previous_interval_h,
       count(*) AS ticks
FROM islands
GROUP BY exchange, symbol_canonical, funding_interval_h, island
WINDOW series AS (PARTITION BY exchange, symbol_canonical ORDER BY min(ts_utc))
