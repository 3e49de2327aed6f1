-- Quantiles of the pause between a venue's ticks.
SELECT exchange, count(*) AS gaps,
       quantile_cont(gap, 0.5) AS p50_s, quantile_cont(gap, 0.9) AS p90_s,
       quantile_cont(gap, 0.99) AS p99_s, max(gap) AS max_s,
       count(*) FILTER (gap > 300) AS gaps_over_5_min
FROM (SELECT exchange, epoch(next_ts - ts_utc) AS gap FROM ${venue_ticks} WHERE next_ts IS NOT NULL)
GROUP BY exchange
