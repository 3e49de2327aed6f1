-- Epochs until each symbol's widest pair has repaid the default round trip.
SELECT symbol_canonical, short_venue, long_venue, epoch_yield, binding_interval_h,
       25e-4 / epoch_yield AS breakeven_epochs
FROM ${current_pairs}
WHERE widest AND epoch_yield > 0
ORDER BY breakeven_epochs, symbol_canonical
