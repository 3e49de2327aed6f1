-- The rows of the last twelve hours, with their partition values.
SELECT ts_utc, exchange, symbol_canonical, funding_rate, apy_norm,
       year(ts_utc)::INT AS year, month(ts_utc)::INT AS month, day(ts_utc)::INT AS day
FROM ${finite_rows}
WHERE ts_utc + INTERVAL 720 MINUTE >= ${newest_tick}
