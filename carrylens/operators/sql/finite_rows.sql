-- The funding rows with NaN and the infinities turned into null.
SELECT * REPLACE (if(isfinite(funding_rate), funding_rate, NULL) AS funding_rate,
                  if(isfinite(predicted_rate), predicted_rate, NULL) AS predicted_rate,
                  if(isfinite(mark_price), mark_price, NULL) AS mark_price,
                  if(isfinite(index_price), index_price, NULL) AS index_price,
                  if(isfinite(open_interest_usd), open_interest_usd, NULL) AS open_interest_usd,
                  if(isfinite(volume_24h_usd), volume_24h_usd, NULL) AS volume_24h_usd,
                  if(isfinite(apy_norm), apy_norm, NULL) AS apy_norm)
FROM ${stored_rows}
