-- All earning pairs, ranked within their symbol by hours to break even.
SELECT *, row_number() OVER (PARTITION BY symbol_canonical
                             ORDER BY breakeven_hours, short_venue, long_venue)::INT AS pair_rank
FROM (SELECT symbol_canonical, short_venue, long_venue, epoch_yield, binding_interval_h, total_cost,
             total_cost / epoch_yield AS breakeven_epochs,
             breakeven_epochs * binding_interval_h AS breakeven_hours
      FROM ${current_pairs}
      WHERE epoch_yield > 0)
