-- The widest pair among each symbol's liquid live rows, in percent.
WITH legs AS (
    SELECT *, row_number() OVER (
               ORDER BY exchange, funding_rate DESC, funding_interval_h DESC, predicted_rate DESC,
                        next_funding_ts DESC, mark_price DESC, index_price DESC,
                        open_interest_usd DESC, volume_24h_usd DESC) AS preference
    FROM ${live_snapshot}
    WHERE volume_24h_usd >= 2e6 AND open_interest_usd >= 1e6 AND abs(apy_norm) >= 0.3)
SELECT symbol_canonical AS symbol, s.exchange AS short_venue, l.exchange AS long_venue,
       round_even(s.apy_norm * 100 * 10, 0) / 10 AS apy_short_pct,
       round_even(l.apy_norm * 100 * 10, 0) / 10 AS apy_long_pct,
       round_even((s.apy_norm - l.apy_norm) * 100 * 10, 0) / 10 AS delta_apy_pct,
       s.volume_24h_usd AS vol24h_short, l.volume_24h_usd AS vol24h_long,
       s.open_interest_usd AS oi_short, l.open_interest_usd AS oi_long,
       s.funding_interval_h AS interval_short_h, l.funding_interval_h AS interval_long_h
FROM legs s JOIN legs l USING (symbol_canonical)
WHERE s.apy_norm - l.apy_norm >= 0.5
QUALIFY row_number() OVER (PARTITION BY symbol_canonical
                           ORDER BY s.apy_norm DESC, s.preference, l.apy_norm, l.preference) = 1
ORDER BY s.apy_norm - l.apy_norm DESC, symbol
