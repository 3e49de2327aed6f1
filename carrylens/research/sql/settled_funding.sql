-- Settled rates and their running total.
SELECT exchange, symbol_canonical, next_funding_ts AS payout_ts, funding_rate AS settled_rate,
       epoch(next_funding_ts - ts_utc) AS quote_age_s,
       round(sum(funding_rate) OVER (PARTITION BY exchange, symbol_canonical
                                     ORDER BY next_funding_ts), 10) AS cumulative_rate
FROM ${settlements}
