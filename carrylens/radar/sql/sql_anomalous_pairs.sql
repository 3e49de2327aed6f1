-- Widest pairs of the last twelve hours with a persistent anomaly on either leg.
WITH legs AS (
    SELECT *, count(*) FILTER (abs(apy_norm) >= 0.5 AND volume_24h_usd >= 2e6)
                  OVER (series ORDER BY place ROWS 2 PRECEDING) = 3 AS anomalous
    FROM ${numbered_rows}
    WHERE ts_utc + INTERVAL 720 MINUTE >= ${newest_tick}
    WINDOW series AS (PARTITION BY exchange, symbol_canonical)
    QUALIFY place = max(place) OVER series),
widest AS (
    SELECT DISTINCT ON (symbol_canonical) symbol_canonical, s, l,
           (s.funding_rate / s.funding_interval_h - l.funding_rate / l.funding_interval_h)
               * least(s.funding_interval_h, l.funding_interval_h) AS earned
    FROM legs s JOIN legs l USING (symbol_canonical)
    ORDER BY s.apy_norm DESC, s.exchange, l.apy_norm, l.exchange)
SELECT symbol_canonical, s.exchange AS short_venue, l.exchange AS long_venue,
       s.apy_norm - l.apy_norm AS delta_apy, 25e-4 / earned AS breakeven_epochs,
       s.anomalous AS short_anomalous, l.anomalous AS long_anomalous
FROM widest
WHERE earned > 0 AND (s.anomalous OR l.anomalous)
ORDER BY breakeven_epochs, symbol_canonical
