-- The usable rates with whatever enrichment came for them.
SELECT exchange, poll_ts_ms, symbol_key, symbol, funding_rate, volume_24h_usd, open_interest_usd
FROM ${enriched_rates}
