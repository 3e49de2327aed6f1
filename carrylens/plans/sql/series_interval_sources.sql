-- Per collected series, the rows whose interval came from an override or is only the fallback.
WITH stored AS (
    SELECT r.*, json_extract(coalesce(info, '{}'), '/' || info_key) AS field,
           if(json_type(field) <> 'VARCHAR' OR regexp_full_match(field::VARCHAR, '"\d+"'),
              try_cast(trim(field::VARCHAR, '"') AS DOUBLE) / units_per_hour, NULL) AS hours,
           stated_h IS NULL AND coalesce(hours IN (1, 2, 4, 8), false) AS is_overridden,
           stated_h IS NULL AND NOT is_overridden AS is_fallback,
           funding_rate * (8760e0 / coalesce(stated_h, if(is_overridden, hours, 8))) AS apy
    FROM ${collected_rates} r
    JOIN (SELECT poll_id FROM polls) USING (poll_id)
    LEFT JOIN interval_overrides USING (exchange)
    WHERE exchange IN (SELECT exchange FROM venues WHERE enabled))
SELECT exchange, symbol AS symbol_canonical, count(*) AS rows_total,
       count(*) FILTER (is_overridden) AS overridden, count(*) FILTER (is_fallback) AS fallbacks,
       sum(if(isfinite(apy), abs(apy), 0)) AS abs_apy_sum,
       epoch_ms(max(poll_ts_ms) FILTER (is_fallback)) AS last_fallback_ts,
       last(poll_id ORDER BY poll_ts_ms, poll_id) FILTER (is_fallback) AS last_fallback_poll_id
FROM stored
GROUP BY ALL
