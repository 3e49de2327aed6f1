-- Repeats, delays and overtaking of each venue's polls, hour by hour.
WITH landed AS (
    SELECT poll_id, exchange, poll_ts_ms, landed_at, count(*) AS deliveries,
           (epoch_us(landed_at) - poll_ts_ms * 1000) / 1e6 AS delay
    FROM polls GROUP BY ALL)
SELECT exchange, date_trunc('hour', epoch_ms(poll_ts_ms)) AS hour_start, count(*) AS polls,
       sum(deliveries - 1)::BIGINT AS redeliveries, count(*) FILTER (delay > 45) AS late,
       count(*) FILTER (delay > 300) AS stale_on_arrival, count(*) FILTER (passed) AS overtaken,
       max(delay) AS max_delay_s
FROM (SELECT *, EXISTS (SELECT 1 FROM landed o
                        WHERE o.exchange = p.exchange AND o.poll_ts_ms > p.poll_ts_ms
                          AND o.landed_at < p.landed_at) AS passed
      FROM landed p)
GROUP BY ALL
