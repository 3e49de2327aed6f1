-- The series whose last three rows are all fresh, extreme and liquid.
SELECT exchange, symbol_canonical, max(ts_utc) AS ts_utc, last(apy_norm ORDER BY place) AS apy_norm,
       min(abs(apy_norm)) AS min_abs_apy, min(volume_24h_usd) AS min_volume_24h_usd
FROM (SELECT * FROM ${numbered_rows}
      QUALIFY place + 3 > max(place) OVER (PARTITION BY exchange, symbol_canonical))
WHERE ts_utc + INTERVAL 5 MINUTE >= ${newest_tick}
  AND abs(apy_norm) >= 0.5 AND volume_24h_usd >= 2e6
GROUP BY exchange, symbol_canonical
HAVING count(*) = 3
