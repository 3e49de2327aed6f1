-- The rate records that their venue's way of polling allows.
SELECT record_id, r.exchange, symbol_key, if(has_batch_rates, 'batch', 'per_symbol') AS route
FROM raw_rates r
JOIN venues v ON v.exchange = r.exchange
LEFT JOIN ${eligible_markets} m ON m.exchange = r.exchange AND m.symbol = r.symbol_key
WHERE enabled AND (has_batch_rates OR has_single_rate AND m.symbol IS NOT NULL)
