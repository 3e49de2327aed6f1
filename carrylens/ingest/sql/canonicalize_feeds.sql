-- The enriched rate records as funding rows.
SELECT epoch_ms(poll_ts_ms) AS ts_utc, exchange, symbol AS symbol_canonical, funding_rate,
       funding_interval_h,
       CASE WHEN isfinite(next_funding_rate) AND next_funding_rate <> 0 THEN next_funding_rate
            WHEN isfinite(predicted_rate) THEN predicted_rate END AS predicted_rate,
       epoch_ms(if(payout_ms >= 0 AND payout_ms < epoch_ms(TIMESTAMP '2201-01-01'),
                   payout_ms, NULL)) AS next_funding_ts,
       if(isfinite(mark_price), mark_price, NULL) AS mark_price,
       if(isfinite(index_price), index_price, NULL) AS index_price,
       open_interest_usd, volume_24h_usd, funding_rate * (8760e0 / funding_interval_h) AS apy_norm
FROM (SELECT *, if(funding_timestamp <> 0, funding_timestamp, next_funding_timestamp) AS payout_ms
      FROM ${enriched_rates})
JOIN ${infer_funding_intervals} USING (record_id)
