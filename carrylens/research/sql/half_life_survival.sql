-- Kaplan-Meier survival of each venue's anomalies at seven horizons.
WITH steps AS (
    SELECT exchange, duration_s, count(*) AS ended, count(*) FILTER (NOT censored) AS events,
           sum(count(*)) OVER (PARTITION BY exchange ORDER BY duration_s DESC) AS at_risk
    FROM ${anomaly_half_life}
    GROUP BY exchange, duration_s)
SELECT exchange, horizon_min, sum(ended)::BIGINT AS episodes,
       sum(if(duration_s <= 60 * horizon_min, events, 0))::BIGINT AS halved,
       product(if(duration_s <= 60 * horizon_min, 1 - events / at_risk, 1)) AS survival
FROM (SELECT *, unnest([15, 30, 60, 120, 240, 480, 1440]) AS horizon_min FROM steps)
GROUP BY ALL
