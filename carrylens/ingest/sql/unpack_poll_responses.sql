-- One row per poll and key, with the numbers of its three entries.
SELECT poll_id, symbol_key, exchange, epoch_ms(poll_ts_ms) AS poll_ts,
       bool_or(feed = 'rates') AS in_rates, bool_or(feed = 'tickers') AS in_tickers,
       bool_or(feed = 'open_interest') AS in_open_interest,
       max(numbers['fundingRate']) FILTER (feed = 'rates') AS funding_rate,
       max(numbers['markPrice']) FILTER (feed = 'rates') AS mark_price,
       max(numbers['quoteVolume']) FILTER (feed = 'tickers') AS quote_volume,
       max(numbers['openInterestValue']) FILTER (feed = 'open_interest') AS open_interest_value,
       max(numbers['openInterestAmount']) FILTER (feed = 'open_interest') AS open_interest_amount
FROM ${poll_entries}
GROUP BY ALL
