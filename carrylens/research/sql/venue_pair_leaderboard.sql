-- How often each venue pair had a symbol's widest hourly spread, if that was wide.
SELECT short_venue, long_venue, count(*) AS wins, count(DISTINCT symbol_canonical) AS symbols,
       avg(delta) AS mean_delta_apy, max(delta) AS max_delta_apy,
       count(*) / sum(count(*)) OVER () AS win_share
FROM (SELECT symbol_canonical, first(exchange ORDER BY apy_close DESC, exchange) AS short_venue,
             first(exchange ORDER BY apy_close, exchange) AS long_venue,
             max(apy_close) - min(apy_close) AS delta
      FROM ${hourly_closes} GROUP BY symbol_canonical, hour_start)
WHERE delta >= 0.5
GROUP BY short_venue, long_venue
ORDER BY wins DESC, short_venue, long_venue
