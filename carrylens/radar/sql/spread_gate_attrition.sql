-- Per venue, the latest rows that pass all leg gates and those that each gate stops.
SELECT exchange, count(*) AS series,
       count(*) FILTER (volume_24h_usd >= 2e6 AND open_interest_usd >= 1e6
                        AND abs(apy_norm) >= 0.3) AS legs,
       count(*) FILTER (volume_24h_usd < 2e6) AS low_volume,
       count(*) FILTER (open_interest_usd < 1e6) AS low_open_interest,
       count(*) FILTER (abs(apy_norm) < 0.3) AS low_apy,
       count(*) - count(volume_24h_usd) AS unknown_volume,
       count(*) - count(open_interest_usd) AS unknown_open_interest
FROM ${latest_funding}
GROUP BY exchange
