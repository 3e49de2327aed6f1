-- Ticks whose three newest rows of the past five minutes are all extreme and liquid.
SELECT exchange, symbol_canonical, ts_utc, apy_norm, min(abs(apy_norm)) OVER streak AS min_abs_apy,
       min(coalesce(volume_24h_usd, 0)) OVER streak AS min_volume_24h_usd
FROM ${numbered_rows}
WINDOW streak AS (PARTITION BY exchange, symbol_canonical ORDER BY place ROWS 2 PRECEDING)
QUALIFY place >= 3 AND place = max(place) OVER (PARTITION BY exchange, symbol_canonical, ts_utc)
    AND min(ts_utc) OVER streak >= ts_utc - INTERVAL 5 MINUTE
    AND min_abs_apy >= 0.5 AND min_volume_24h_usd >= 2e6
