-- Totals of the history after the normalized feeds have been upserted into it.
SELECT ts_utc::DATE AS utc_day, exchange, count(*) AS rows_total,
       count(*) FILTER (NOT replaced) AS keys_inserted, count(*) FILTER (replaced) AS keys_replaced,
       sum(if(isfinite(apy_norm), abs(apy_norm), 0)) AS abs_apy_sum
FROM ${backfilled_rows}
GROUP BY ALL
