-- The moment that stands in for the wall clock.
SELECT max(ts_utc) FROM ${stored_rows}
