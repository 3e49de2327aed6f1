-- Correlation of two venues' hourly changes at lags of up to three hours.
WITH changes AS (SELECT *, apy_close - apy_before AS change FROM ${hourly_steps})
SELECT a.exchange AS leader, b.exchange AS follower, lag_h, count(*) AS samples,
       if(samples >= 3 AND count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1,
          corr(a.change, b.change), NULL) AS correlation
FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_h FROM changes) a
JOIN changes b ON b.symbol_canonical = a.symbol_canonical AND b.exchange <> a.exchange
              AND b.hour_start = a.hour_start + to_hours(lag_h)
GROUP BY leader, follower, lag_h
