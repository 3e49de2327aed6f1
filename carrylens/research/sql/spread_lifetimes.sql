-- Runs of consecutive hours in which a venue pair's spread was wide.
WITH closes AS ${hourly_closes},
spreads AS (
    SELECT symbol_canonical, s.exchange AS short_venue, l.exchange AS long_venue, hour_start,
           s.apy_close - l.apy_close AS delta
    FROM closes s JOIN closes l USING (symbol_canonical, hour_start)),
wide AS (
    SELECT *, hour_start - to_hours(row_number() OVER (
               PARTITION BY symbol_canonical, short_venue, long_venue
               ORDER BY hour_start)) AS island
    FROM spreads WHERE delta >= 0.5),
lifetimes AS (
    SELECT symbol_canonical, short_venue, long_venue, min(hour_start) AS start_hour,
           count(*) AS wide_hours, max(delta) AS peak_delta_apy, avg(delta) AS mean_delta_apy,
           max(hour_start) + INTERVAL 1 HOUR AS hour_start
    FROM wide GROUP BY symbol_canonical, short_venue, long_venue, island)
SELECT lifetimes.* EXCLUDE (hour_start), delta IS NOT NULL AS closed
FROM lifetimes LEFT JOIN spreads USING (symbol_canonical, short_venue, long_venue, hour_start)
