-- Errors of the predicted rate, and of no change, against the next settlement.
SELECT exchange, count(*) AS cases, avg(abs(predicted_rate - actual)) AS mae,
       avg(abs(funding_rate - actual)) AS naive_mae,
       avg((sign(predicted_rate) = sign(actual))::INT) AS sign_hit_share
FROM (SELECT *, lead(funding_rate) OVER series AS actual
      FROM ${settlements}
      WINDOW series AS (PARTITION BY exchange, symbol_canonical ORDER BY next_funding_ts)
      QUALIFY lead(next_funding_ts) OVER series <= next_funding_ts + INTERVAL 8 HOUR)
WHERE predicted_rate IS NOT NULL
GROUP BY exchange
