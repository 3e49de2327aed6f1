-- The series whose 8-hour rows an override corrects, with their extremes before and after.
WITH stated AS (
    SELECT exchange, symbol AS symbol_canonical, poll_ts_ms, record_id,
           json_extract(if(json_valid(info), info, '{}'), '/' || info_key) AS field,
           try_cast(trim(field::VARCHAR, '"') AS DOUBLE) / units_per_hour AS hours
    FROM raw_rates JOIN interval_overrides USING (exchange)
    WHERE json_type(field) <> 'VARCHAR' OR regexp_full_match(field::VARCHAR, '"\d+"')),
newest AS (
    SELECT exchange, symbol_canonical,
           last(hours ORDER BY poll_ts_ms, record_id)::TINYINT AS interval_h
    FROM stated WHERE hours IN (1, 2, 4, 8) GROUP BY ALL)
SELECT exchange, symbol_canonical, interval_h, count(*) AS rows_restated,
       max(abs(apy_norm)) AS max_abs_apy_before,
       max(abs(funding_rate * (8760e0 / interval_h))) AS max_abs_apy_after
FROM ${finite_rows} JOIN newest USING (exchange, symbol_canonical)
WHERE funding_interval_h = 8 AND interval_h <> 8
GROUP BY ALL
