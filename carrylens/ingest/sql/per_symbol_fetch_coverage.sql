-- For each swap of a per-symbol venue, the venue's ticks and those in which the swap came back.
SELECT exchange, m.symbol, count(DISTINCT poll_ts_ms) AS ticks_attempted,
       count(DISTINCT poll_ts_ms) FILTER (symbol_key = m.symbol) AS ticks_ok,
       epoch_ms(max(poll_ts_ms) FILTER (symbol_key = m.symbol)) AS last_ok_ts,
       ticks_ok / nullif(ticks_attempted, 0) AS ok_share
FROM ${eligible_markets} m
JOIN venues USING (exchange)
LEFT JOIN raw_rates USING (exchange)
WHERE enabled AND has_single_rate AND has_batch_rates IS NOT TRUE
GROUP BY exchange, m.symbol
