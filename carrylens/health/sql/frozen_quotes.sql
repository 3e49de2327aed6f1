-- Runs of three or more equal quotes that last an hour or more.
WITH quotes AS (
    SELECT DISTINCT ON (exchange, symbol_canonical, ts_utc) *
    FROM ${finite_rows}
    WHERE funding_rate IS NOT NULL AND mark_price > 0
    ORDER BY funding_rate DESC, mark_price DESC),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY exchange, symbol_canonical ORDER BY ts_utc)
              - row_number() OVER (PARTITION BY exchange, symbol_canonical, funding_rate, mark_price
                                   ORDER BY ts_utc) AS island
    FROM quotes)
SELECT exchange, symbol_canonical, min(ts_utc) AS start_ts, max(ts_utc) AS end_ts,
       count(*) AS ticks, funding_rate, mark_price
FROM islands
GROUP BY exchange, symbol_canonical, funding_rate, mark_price, island
HAVING ticks >= 3 AND end_ts >= start_ts + INTERVAL 60 MINUTE
