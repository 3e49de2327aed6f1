-- The commonest spacing of each series' payouts beside its commonest stored interval.
WITH announcing AS (
    SELECT * FROM ${stored_rows}
    WHERE next_funding_ts > ts_utc AND next_funding_ts <= ts_utc + INTERVAL 8 HOUR),
spacings AS (
    SELECT exchange, symbol_canonical, count(*) OVER series AS payouts,
           epoch(next_funding_ts - lag(next_funding_ts) OVER (series ORDER BY next_funding_ts))
               / 3600 AS observed_interval_h
    FROM (SELECT DISTINCT exchange, symbol_canonical, next_funding_ts FROM announcing)
    WINDOW series AS (PARTITION BY exchange, symbol_canonical)),
observed AS (
    SELECT DISTINCT ON (exchange, symbol_canonical) * FROM spacings
    WHERE observed_interval_h IS NOT NULL
    GROUP BY exchange, symbol_canonical, payouts, observed_interval_h
    ORDER BY count(*) DESC, observed_interval_h),
believed AS (
    SELECT DISTINCT ON (exchange, symbol_canonical)
           exchange, symbol_canonical, funding_interval_h AS stored_interval_h
    FROM announcing
    GROUP BY exchange, symbol_canonical, funding_interval_h
    ORDER BY count(*) DESC, funding_interval_h)
SELECT *, stored_interval_h <> observed_interval_h AS mismatch,
       stored_interval_h / observed_interval_h AS apy_factor
FROM observed JOIN believed USING (exchange, symbol_canonical)
