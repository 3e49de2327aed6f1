-- Every ordered pair of a symbol's latest rows, a row with itself included, priced at real costs.
WITH legs AS ${latest_funding}
SELECT s.symbol_canonical, s.exchange AS short_venue, l.exchange AS long_venue,
       s.apy_norm AS apy_short, l.apy_norm AS apy_long,
       least(s.funding_interval_h, l.funding_interval_h) AS binding_interval_h,
       (s.funding_rate / s.funding_interval_h - l.funding_rate / l.funding_interval_h)
           * binding_interval_h AS epoch_yield,
       2 * coalesce(short_fee.taker_fee, 5e-4) + 2 * coalesce(long_fee.taker_fee, 5e-4)
           + coalesce(cost.basis_cost_bps, 5e0) / 10000 AS total_cost,
       count(*) OVER (PARTITION BY s.symbol_canonical) > 1 AS has_rivals,
       row_number() OVER (PARTITION BY s.symbol_canonical
                          ORDER BY s.apy_norm DESC, s.exchange, l.apy_norm, l.exchange) = 1
           AS widest
FROM legs s
JOIN legs l ON l.symbol_canonical = s.symbol_canonical
LEFT JOIN venue_fees short_fee ON short_fee.exchange = s.exchange
LEFT JOIN venue_fees long_fee ON long_fee.exchange = l.exchange
LEFT JOIN pair_costs cost ON cost.short_venue = s.exchange AND cost.long_venue = l.exchange
