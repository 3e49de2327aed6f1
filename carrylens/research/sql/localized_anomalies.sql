-- Extreme closes far from the median of two or more other venues.
WITH closes AS ${hourly_closes},
compared AS (
    SELECT own.*, count(*) AS peers, list(peer.apy_close ORDER BY peer.apy_close) AS others
    FROM closes own JOIN closes peer USING (symbol_canonical, hour_start)
    WHERE peer.exchange <> own.exchange AND abs(own.apy_close) >= 0.5
    GROUP BY ALL)
SELECT * EXCLUDE (others),
       (others[(peers + 1) // 2] + others[peers // 2 + 1]) / 2 AS peer_median_apy,
       apy_close - peer_median_apy AS excess_apy
FROM compared
WHERE peers >= 2 AND abs(excess_apy) >= 0.5
