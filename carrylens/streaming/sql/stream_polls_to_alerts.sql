-- The windows of the collected rows in which a pair repays its own costs within three epochs.
WITH funding AS MATERIALIZED ${collect_polls_to_lake}
SELECT window_start, symbol_canonical, short_venue, long_venue, earned AS epoch_yield,
       2 * coalesce(short_fee.taker_fee, 5e-4) + 2 * coalesce(long_fee.taker_fee, 5e-4)
           + coalesce(basis_cost_bps, 5e0) / 10000 AS total_cost,
       total_cost / earned AS breakeven_epochs
FROM ${window_pairs}
LEFT JOIN pair_costs USING (short_venue, long_venue)
LEFT JOIN venue_fees short_fee ON short_fee.exchange = short_venue
LEFT JOIN venue_fees long_fee ON long_fee.exchange = long_venue
WHERE earned > 0 AND breakeven_epochs <= 3
