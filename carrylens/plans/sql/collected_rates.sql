-- The usable rate entries of each distinct poll, with the interval that their info states.
WITH raw_rates AS MATERIALIZED (
    SELECT row_number() OVER () AS record_id, poll_id, exchange, poll_ts_ms, symbol_key, symbol,
           numbers['fundingRate'] AS funding_rate, (entry -> 'info')::VARCHAR AS info
    FROM ${poll_entries}
    WHERE feed = 'rates' AND symbol IS NOT NULL AND funding_rate IS NOT NULL)
SELECT raw_rates.*, lenient AS stated_h FROM raw_rates JOIN ${stated_intervals} USING (record_id)
