-- The series with a usable record whose interval was assumed.
SELECT exchange, symbol, count(*) AS records, count(*) FILTER (defaulted) AS defaulted_records,
       epoch_ms(min(poll_ts_ms) FILTER (defaulted)) AS first_ts,
       epoch_ms(max(poll_ts_ms) FILTER (defaulted)) AS last_ts,
       last(info ORDER BY poll_ts_ms, record_id) FILTER (defaulted) AS last_info
FROM raw_rates JOIN ${infer_funding_intervals} USING (record_id)
WHERE symbol IS NOT NULL AND isfinite(funding_rate)
GROUP BY exchange, symbol
HAVING bool_or(defaulted)
