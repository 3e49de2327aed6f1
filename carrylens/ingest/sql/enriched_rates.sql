-- The last rate record of each tick and key, if usable, with its volume and open interest.
WITH r AS (SELECT DISTINCT ON (exchange, poll_ts_ms, symbol_key) *
           FROM raw_rates ORDER BY record_id DESC),
     t AS (SELECT DISTINCT ON (exchange, poll_ts_ms, symbol_key) *
           FROM raw_tickers ORDER BY record_id DESC),
     o AS (SELECT DISTINCT ON (exchange, poll_ts_ms, symbol_key) *
           FROM raw_open_interest ORDER BY record_id DESC)
SELECT r.*, if(isfinite(quote_volume), quote_volume, NULL) AS volume_24h_usd,
       CASE WHEN isfinite(open_interest_value) THEN open_interest_value
            WHEN isfinite(open_interest_amount) AND isfinite(mark_price) AND mark_price <> 0
                THEN open_interest_amount * mark_price END AS open_interest_usd
FROM r
LEFT JOIN t USING (exchange, poll_ts_ms, symbol_key)
LEFT JOIN o USING (exchange, poll_ts_ms, symbol_key)
WHERE symbol IS NOT NULL AND isfinite(funding_rate)
