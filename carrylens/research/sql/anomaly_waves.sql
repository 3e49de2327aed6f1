-- Chains of overlapping episodes of one symbol and sign.
WITH marked AS (
    SELECT *, coalesce(start_ts > max(end_ts) OVER (
               PARTITION BY symbol_canonical, direction ORDER BY start_ts, exchange
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM ${anomaly_episodes}),
members AS (
    SELECT e.*, head.start_ts AS wave_start, head.exchange AS first_venue
    FROM marked e
    ASOF JOIN (SELECT * FROM marked WHERE opens) head USING (symbol_canonical, direction, start_ts))
SELECT symbol_canonical, direction, wave_start AS start_ts, max(end_ts) AS end_ts,
       count(*) AS episodes, count(DISTINCT exchange) AS venues, first_venue,
       max(abs(peak_apy)) AS peak_abs_apy,
       epoch(min(members.start_ts) FILTER (exchange <> first_venue) - wave_start) AS spread_delay_s
FROM members
GROUP BY symbol_canonical, direction, wave_start, first_venue
