-- Ten sweeps of median polish over the mean closes of symbols on two or more venues.
WITH RECURSIVE polish AS (
    SELECT 0 AS sweep, exchange, symbol_canonical, avg(apy_close) AS level,
           0e0 AS effect, 0e0 AS premium
    FROM ${hourly_closes}
    GROUP BY exchange, symbol_canonical
    QUALIFY count(*) OVER (PARTITION BY symbol_canonical) > 1
    UNION ALL
    SELECT *, median(level - effect) OVER (PARTITION BY exchange)
    FROM (SELECT sweep + 1, exchange, symbol_canonical, level,
                 median(level - premium) OVER (PARTITION BY symbol_canonical) AS effect
          FROM polish WHERE sweep < 10))
SELECT exchange, count(*) AS series, premium AS premium_apy,
       median(abs(level - effect - premium)) AS median_abs_residual
FROM polish
WHERE sweep = 10
GROUP BY exchange, premium
