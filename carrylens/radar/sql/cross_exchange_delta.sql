-- The APY gap of each symbol's widest pair.
SELECT symbol_canonical, short_venue AS venue_max, long_venue AS venue_min,
       apy_short AS apy_max, apy_long AS apy_min, apy_short - apy_long AS delta_apy
FROM ${current_pairs}
WHERE widest AND has_rivals
ORDER BY delta_apy DESC, symbol_canonical
