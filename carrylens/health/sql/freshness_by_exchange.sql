-- Size of each venue's history, and the minute boundaries since its last row.
WITH series AS (SELECT exchange, symbol_canonical, count(*) AS size, max(ts_utc) AS ended
                FROM ${stored_rows} GROUP BY ALL)
SELECT exchange, sum(size)::BIGINT AS rows_total, count(*) AS symbols_seen, max(ended) AS last_ts,
       epoch_ms(${newest_tick}) // 60000 - epoch_ms(max(ended)) // 60000 AS lag_minutes
FROM series
GROUP BY exchange
ORDER BY lag_minutes, exchange
