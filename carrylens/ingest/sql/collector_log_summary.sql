-- Logged events per day, venue and error type.
SELECT logged_at::DATE AS utc_day, exchange, event,
       split_part(split_part(log_line, ' err_type=', 2), ' ', 1) AS err_type,
       count(*) AS line_count, min(logged_at) AS first_ts, max(logged_at) AS last_ts,
       sum(if(event = 'collector.tick' AND regexp_full_match(rest, ' rows=\d{1,9}'),
              try_cast(split_part(rest, '=', 2) AS BIGINT), 0))::BIGINT AS rows_reported
FROM ${logged_events}
GROUP BY ALL
