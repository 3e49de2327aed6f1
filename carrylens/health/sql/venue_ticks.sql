-- Each venue's distinct times, with their size and the time of the next.
SELECT exchange, ts_utc, count(*) AS size, count(DISTINCT symbol_canonical) AS symbols,
       lead(ts_utc) OVER (PARTITION BY exchange ORDER BY ts_utc) AS next_ts
FROM ${stored_rows}
GROUP BY exchange, ts_utc
