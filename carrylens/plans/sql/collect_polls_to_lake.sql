-- The entries of every delivery of an enabled venue's poll, normalized like the flat feeds.
WITH delivered AS (
    SELECT row_number() OVER () AS record_id, e.exchange, e.poll_ts_ms,
           delivery || ':' || symbol_key AS symbol_key, feed, symbol, entry, numbers
    FROM ${poll_entries} e
    JOIN (SELECT poll_id, row_number() OVER () AS delivery FROM polls) USING (poll_id)
    WHERE e.exchange IN (SELECT exchange FROM venues WHERE enabled)),
raw_rates AS MATERIALIZED (
    SELECT record_id, exchange, poll_ts_ms, symbol_key, symbol,
           numbers['fundingRate'] AS funding_rate, numbers['nextFundingRate'] AS next_funding_rate,
           numbers['predictedRate'] AS predicted_rate,
           floor(greatest(least(coalesce(numbers['fundingTimestamp'], 0), 1e18), -1))::BIGINT
               AS funding_timestamp,
           try_cast(floor(numbers['nextFundingTimestamp']) AS BIGINT) AS next_funding_timestamp,
           numbers['markPrice'] AS mark_price, numbers['indexPrice'] AS index_price,
           (entry -> 'info')::VARCHAR AS info
    FROM delivered WHERE feed = 'rates'),
raw_tickers AS (
    SELECT record_id, exchange, poll_ts_ms, symbol_key, numbers['quoteVolume'] AS quote_volume
    FROM delivered WHERE feed = 'tickers'),
raw_open_interest AS (
    SELECT record_id, exchange, poll_ts_ms, symbol_key,
           numbers['openInterestValue'] AS open_interest_value,
           numbers['openInterestAmount'] AS open_interest_amount
    FROM delivered WHERE feed = 'open_interest')
SELECT * FROM ${canonicalize_feeds}
