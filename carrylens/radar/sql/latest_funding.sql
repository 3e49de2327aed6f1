-- The newest row of each series, if it is at most five minutes old.
SELECT DISTINCT ON (exchange, symbol_canonical) * EXCLUDE (place)
FROM ${numbered_rows}
WHERE ts_utc + INTERVAL 5 MINUTE >= ${newest_tick}
ORDER BY place DESC
