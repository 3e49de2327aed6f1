-- Ticks four or more deviations from the basis of the 24 whole hours before.
WITH ticks AS (
    SELECT exchange, symbol_canonical, ts_utc,
           max((mark_price - index_price) / index_price * 10000) AS basis_bps
    FROM ${finite_rows}
    WHERE mark_price > 0 AND index_price > 0
    GROUP BY ALL),
judged AS (
    SELECT *, count(*) OVER past_day AS baseline_ticks,
           avg(basis_bps) OVER past_day AS baseline_mean_bps,
           stddev_samp(basis_bps) OVER past_day AS baseline_stddev_bps
    FROM ticks
    WINDOW past_day AS (PARTITION BY exchange, symbol_canonical ORDER BY date_trunc('hour', ts_utc)
                        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING))
SELECT *, (basis_bps - baseline_mean_bps) / baseline_stddev_bps AS z_score
FROM judged
WHERE baseline_ticks >= 20 AND baseline_stddev_bps >= 0.01 AND abs(z_score) >= 4
