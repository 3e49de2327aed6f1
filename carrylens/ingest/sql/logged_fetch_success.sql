-- Single-symbol fetches tried and succeeded per day and venue, as logged.
SELECT logged_at::DATE AS utc_day, exchange, count(*) AS ticks,
       sum(tried)::BIGINT AS symbols_attempted, sum(ok)::BIGINT AS symbols_ok,
       sum(ok) / nullif(sum(tried), 0) AS ok_share, min(ok / nullif(tried, 0)) AS worst_ok_share
FROM (SELECT *, try_cast(regexp_extract(rest, 'attempted=(\d+)', 1) AS BIGINT) AS tried,
             try_cast(regexp_extract(rest, 'ok=(\d+)', 1) AS BIGINT) AS ok
      FROM ${logged_events})
WHERE event = 'funding.fallback'
  AND regexp_full_match(rest, ' symbols_attempted=\d{1,9} symbols_ok=\d{1,9}')
GROUP BY ALL
