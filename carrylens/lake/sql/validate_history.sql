-- Violations of each rule per day and venue.
WITH tallies AS (
    SELECT ts_utc::DATE AS utc_day, exchange, count(*) AS rows_checked,
           count_if(list_bool_or([NOT isfinite(x) FOR x IN [
               funding_rate, predicted_rate, mark_price, index_price, open_interest_usd,
               volume_24h_usd, apy_norm]])) AS non_finite,
           count_if(funding_interval_h NOT IN (1, 2, 4, 8)) AS bad_interval,
           count_if(funding_interval_h IN (1, 2, 4, 8)
                    AND isfinite(funding_rate) AND isfinite(apy_norm)
                    AND abs(apy_norm - funding_rate * (8760e0 / funding_interval_h)) > 1e-9)
               AS apy_mismatch,
           count_if(isfinite(mark_price) AND mark_price <= 0
                    OR isfinite(index_price) AND index_price <= 0) AS bad_price,
           count_if(isfinite(open_interest_usd) AND open_interest_usd < 0
                    OR isfinite(volume_24h_usd) AND volume_24h_usd < 0) AS negative_liquidity,
           count_if(next_funding_ts < ts_utc OR next_funding_ts > ts_utc + INTERVAL 8 HOUR)
               AS payout_out_of_range,
           count_if(exchange NOT IN (SELECT exchange FROM venues)) AS unknown_venue
    FROM ${stored_rows}
    GROUP BY ALL)
SELECT utc_day, exchange, rule_name, violations::BIGINT AS violations, rows_checked
FROM (UNPIVOT tallies ON COLUMNS(* EXCLUDE (utc_day, exchange, rows_checked))
      INTO NAME rule_name VALUE violations)
WHERE violations > 0
