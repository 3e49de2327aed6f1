-- Each pair's first window of the day in which it broke even within three epochs.
SELECT DISTINCT ON (utc_day, symbol_canonical, short_venue, long_venue)
       window_start::DATE AS utc_day, symbol_canonical, short_venue, long_venue, window_start,
       25e-4 / earned AS breakeven_epochs
FROM ${window_pairs}
WHERE earned > 0 AND breakeven_epochs <= 3
ORDER BY window_start
