-- Signals under 27 combinations of thresholds, from the length of each tick's passing streak.
WITH gates AS (
    SELECT * FROM unnest([30, 50, 100]) a(abs_apy_pct),
                  unnest([500000, 2000000, 10000000]::BIGINT[]) v(min_vol)),
ticks AS (
    SELECT *, max(place) OVER (PARTITION BY exchange, symbol_canonical, ts_utc) AS last_place,
           count(*) OVER (PARTITION BY exchange, symbol_canonical ORDER BY ts_utc
                          RANGE INTERVAL 5 MINUTE PRECEDING) AS fresh_rows
    FROM ${numbered_rows}),
streaks AS (
    SELECT abs_apy_pct, min_vol, exchange, symbol_canonical,
           least(fresh_rows, place - max(
               if(abs(apy_norm) >= abs_apy_pct / 100 AND volume_24h_usd >= min_vol, 0, place)
           ) OVER (PARTITION BY abs_apy_pct, min_vol, exchange, symbol_canonical
                   ORDER BY place)) AS streak
    FROM ticks, gates
    QUALIFY place = last_place)
SELECT g.abs_apy_pct, g.min_vol, persist_n, count(exchange) AS signals,
       count(DISTINCT (exchange, symbol_canonical)) FILTER (exchange IS NOT NULL) AS series,
       count(DISTINCT symbol_canonical) AS symbols
FROM (SELECT *, unnest([1, 3, 5]) AS persist_n FROM gates) g
LEFT JOIN streaks s ON s.abs_apy_pct = g.abs_apy_pct AND s.min_vol = g.min_vol
                   AND streak >= persist_n
GROUP BY ALL
