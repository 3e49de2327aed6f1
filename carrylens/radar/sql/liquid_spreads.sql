-- The widest pair among each symbol's liquid and extreme latest rows.
WITH legs AS (
    SELECT * FROM ${latest_funding}
    WHERE volume_24h_usd >= 2e6 AND open_interest_usd >= 1e6 AND abs(apy_norm) >= 0.3)
SELECT symbol_canonical AS symbol, s.exchange AS short_venue, l.exchange AS long_venue,
       s.apy_norm AS apy_short, l.apy_norm AS apy_long, s.apy_norm - l.apy_norm AS delta_apy,
       s.volume_24h_usd AS vol24h_short, l.volume_24h_usd AS vol24h_long,
       s.open_interest_usd AS oi_short, l.open_interest_usd AS oi_long,
       s.funding_interval_h AS interval_short_h, l.funding_interval_h AS interval_long_h
FROM legs s JOIN legs l USING (symbol_canonical)
WHERE delta_apy >= 0.5
QUALIFY row_number() OVER (PARTITION BY symbol_canonical
                           ORDER BY s.apy_norm DESC, s.exchange, l.apy_norm, l.exchange) = 1
ORDER BY delta_apy DESC, symbol
