-- Quantiles of the hourly price gap of each ordered venue pair, and its configured cost.
WITH prices AS ${hourly_prices},
gaps AS (
    SELECT s.exchange AS short_venue, l.exchange AS long_venue,
           abs(s.price - l.price) / ((s.price + l.price) / 2) * 10000 AS bps
    FROM prices s JOIN prices l USING (symbol_canonical, hour_start)
    WHERE s.exchange <> l.exchange)
SELECT short_venue, long_venue, count(*) AS samples, quantile_cont(bps, 0.5) AS p50_gap_bps,
       quantile_cont(bps, 0.9) AS p90_gap_bps, coalesce(basis_cost_bps, 5) AS configured_bps
FROM gaps LEFT JOIN pair_costs USING (short_venue, long_venue)
GROUP BY ALL
