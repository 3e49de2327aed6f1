-- Fresh series, venues and pairable symbols at every whole hour, for six maximum ages.
WITH stored AS ${stored_rows},
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(ts_utc)), max(ts_utc), INTERVAL 1 HOUR))
               AS as_of, min(ts_utc) AS began
    FROM stored),
grid AS (
    SELECT as_of, unnest([1, 3, 5, 15, 60, 720]) AS max_age_min FROM hours WHERE as_of >= began),
shown AS (
    SELECT *, count(*) OVER (PARTITION BY as_of, max_age_min, symbol_canonical) AS listings
    FROM (SELECT DISTINCT as_of, max_age_min, exchange, symbol_canonical
          FROM grid JOIN stored ON ts_utc BETWEEN as_of - to_minutes(max_age_min) AND as_of))
SELECT as_of, max_age_min, count(exchange) AS fresh_series,
       count(DISTINCT exchange) AS fresh_venues,
       count(DISTINCT symbol_canonical) FILTER (listings > 1) AS pairable_symbols
FROM grid LEFT JOIN shown USING (as_of, max_age_min)
GROUP BY ALL
