-- The newest fresh row of each series at every multiple of five minutes.
SELECT DISTINCT ON (as_of, exchange, symbol_canonical) *
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts_utc) + to_minutes(unnest([0, 5])) AS as_of
      FROM ${numbered_rows})
WHERE as_of BETWEEN ts_utc AND ${newest_tick}
ORDER BY place DESC
