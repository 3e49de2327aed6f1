-- How often an anomaly began on the source venue one to three hours after it did on the target.
WITH onsets AS (
    SELECT *, sign(apy_close) AS side FROM ${hourly_steps}
    WHERE abs(apy_close) >= 0.5 AND abs(apy_before) < 0.5)
SELECT later.exchange AS source, earlier.exchange AS target, count(*) AS weight
FROM onsets later JOIN onsets earlier USING (symbol_canonical, side)
WHERE later.exchange <> earlier.exchange
  AND date_diff('hour', earlier.hour_start, later.hour_start) BETWEEN 1 AND 3
GROUP BY ALL
