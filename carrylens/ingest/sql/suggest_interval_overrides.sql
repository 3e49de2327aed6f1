-- The field and unit that best give the real payout spacing of 80 % of a venue's unread series.
WITH unread AS (
    SELECT f.exchange, observed_interval_h, count(*) OVER (PARTITION BY f.exchange) AS series,
           if(json_valid(last_info), last_info, '{}') AS payload
    FROM ${interval_fallbacks} f
    JOIN ${payout_spacing_audit} s ON s.exchange = f.exchange AND s.symbol_canonical = f.symbol
    WHERE observed_interval_h IN (1, 2, 4, 8))
SELECT exchange, field.key AS info_key, units_per_hour, count(*) AS series_explained, series,
       series_explained / series AS agreement
FROM unread, json_each(payload) field, unnest([1, 60, 3600, 3600000]::BIGINT[]) u(units_per_hour)
WHERE json_type(payload) = 'OBJECT'
  AND (field.type <> 'VARCHAR' OR regexp_full_match(field.value::VARCHAR, '"\d+"'))
  AND try_cast(trim(field.value::VARCHAR, '"') AS DOUBLE) = units_per_hour * observed_interval_h
GROUP BY exchange, info_key, units_per_hour, series
HAVING agreement >= 0.8
QUALIFY row_number() OVER (PARTITION BY exchange
                           ORDER BY series_explained DESC, info_key, units_per_hour) = 1
