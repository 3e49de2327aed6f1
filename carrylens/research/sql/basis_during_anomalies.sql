-- The distribution of the basis per venue and funding regime.
SELECT exchange,
       CASE WHEN apy_norm >= 0.5 THEN 'positive' WHEN apy_norm <= -0.5 THEN 'negative'
            ELSE 'normal' END AS regime,
       count(*) AS observations, avg(bps) AS mean_bps, stddev_samp(bps) AS stddev_bps,
       quantile_cont(bps, 0.05) AS p05_bps, quantile_cont(bps, 0.5) AS p50_bps,
       quantile_cont(bps, 0.95) AS p95_bps
FROM (SELECT *, (mark_price - index_price) / index_price * 10000 AS bps
      FROM ${finite_rows}
      WHERE apy_norm IS NOT NULL AND mark_price > 0 AND index_price > 0)
GROUP BY ALL
