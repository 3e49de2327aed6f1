-- The last valid mark price of each series in each hour.
SELECT exchange, symbol_canonical, date_trunc('hour', ts_utc) AS hour_start,
       last(mark_price ORDER BY ts_utc, mark_price) AS price
FROM ${finite_rows}
WHERE mark_price > 0
GROUP BY ALL
