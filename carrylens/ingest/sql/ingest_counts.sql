-- Each tick's funnel from rate records to enriched rows.
WITH ticks AS (
    SELECT exchange, poll_ts_ms FROM raw_rates
    UNION SELECT exchange, poll_ts_ms FROM raw_tickers
    UNION SELECT exchange, poll_ts_ms FROM raw_open_interest),
interest AS (
    SELECT DISTINCT ON (exchange, poll_ts_ms, symbol_key) exchange, poll_ts_ms, symbol_key,
           isfinite(open_interest_value) OR isfinite(open_interest_amount) AS reported
    FROM raw_open_interest ORDER BY record_id DESC),
kept AS (
    SELECT record_id AS kept_id, volume_24h_usd, reported
    FROM ${enriched_rates} LEFT JOIN interest USING (exchange, poll_ts_ms, symbol_key))
SELECT exchange, poll_ts_ms, count(record_id) AS records, count(DISTINCT symbol_key) AS symbol_keys,
       count(kept_id) AS rows_usable, count(volume_24h_usd) AS with_volume,
       count(*) FILTER (reported) AS with_open_interest
FROM ticks
LEFT JOIN raw_rates USING (exchange, poll_ts_ms)
LEFT JOIN kept ON kept_id = record_id
GROUP BY ALL
