-- The breakeven ranking at every multiple of five minutes.
WITH legs AS ${replayed_legs},
widest AS (
    SELECT as_of, symbol_canonical, s.exchange AS short_venue, l.exchange AS long_venue,
           (s.funding_rate / s.funding_interval_h - l.funding_rate / l.funding_interval_h)
               * least(s.funding_interval_h, l.funding_interval_h) AS epoch_yield,
           least(s.funding_interval_h, l.funding_interval_h) AS binding_interval_h,
           25e-4 / epoch_yield AS breakeven_epochs
    FROM (SELECT as_of, symbol_canonical, first(legs ORDER BY apy_norm DESC, exchange) AS s,
                 first(legs ORDER BY apy_norm, exchange) AS l
          FROM legs GROUP BY ALL))
SELECT *, row_number() OVER (PARTITION BY as_of
                             ORDER BY breakeven_epochs, symbol_canonical)::INT AS board_rank
FROM widest
WHERE epoch_yield > 0
