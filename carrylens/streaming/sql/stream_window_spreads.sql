-- The widest spread between liquid legs per window and symbol.
SELECT window_start, symbol_canonical AS symbol,
       first(exchange ORDER BY apy_norm DESC, exchange) AS short_venue,
       first(exchange ORDER BY apy_norm, exchange) AS long_venue,
       max(apy_norm) AS apy_short, min(apy_norm) AS apy_long, apy_short - apy_long AS delta_apy
FROM ${window_legs}
WHERE volume_24h_usd >= 2e6 AND open_interest_usd >= 1e6 AND abs(apy_norm) >= 0.3
GROUP BY window_start, symbol_canonical
HAVING delta_apy >= 0.5
