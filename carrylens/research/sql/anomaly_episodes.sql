-- Runs of extreme readings of one sign, with their peaks.
WITH sided AS (
    SELECT *, if(abs(apy_norm) >= 0.5, sign(apy_norm), 0)::INT AS direction FROM ${readings}),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY exchange, symbol_canonical ORDER BY ts_utc)
              - row_number() OVER (PARTITION BY exchange, symbol_canonical, direction
                                   ORDER BY ts_utc) AS island
    FROM sided)
SELECT exchange, symbol_canonical, min(ts_utc) AS start_ts, max(ts_utc) AS end_ts,
       count(*) AS readings, direction,
       first(apy_norm ORDER BY abs(apy_norm) DESC, ts_utc) AS peak_apy,
       first(ts_utc ORDER BY abs(apy_norm) DESC, ts_utc) AS peak_ts
FROM islands
WHERE direction <> 0
GROUP BY exchange, symbol_canonical, direction, island
