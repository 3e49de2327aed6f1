-- Each symbol's widest pair in each window, with what it earns in an epoch.
SELECT window_start, symbol_canonical, s.exchange AS short_venue, l.exchange AS long_venue,
       (s.funding_rate / s.funding_interval_h - l.funding_rate / l.funding_interval_h)
           * least(s.funding_interval_h, l.funding_interval_h) AS earned
FROM (SELECT window_start, symbol_canonical, first(legs ORDER BY apy_norm DESC, exchange) AS s,
             first(legs ORDER BY apy_norm, exchange) AS l
      FROM ${window_legs} legs GROUP BY ALL)
