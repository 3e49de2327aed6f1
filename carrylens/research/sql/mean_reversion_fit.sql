-- Least squares of each close on the close of the hour before.
SELECT *, CASE WHEN slope > 0.001 AND slope < 0.999 THEN ln(0.5) / ln(slope) END AS half_life_h,
       CASE WHEN slope > 0.001 AND slope < 0.999 THEN intercept / (1 - slope) END AS long_run_apy
FROM (SELECT exchange, symbol_canonical, count(*) AS samples,
             regr_slope(apy_close, apy_before) AS slope,
             regr_intercept(apy_close, apy_before) AS intercept
      FROM ${hourly_steps}
      GROUP BY exchange, symbol_canonical
      HAVING samples >= 12 AND count(DISTINCT apy_before) > 1)
