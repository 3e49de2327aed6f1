-- The time of each venue's last tick in any feed.
SELECT exchange, epoch_ms(max(poll_ts_ms)) AS ts_utc
FROM (FROM raw_rates UNION ALL BY NAME FROM raw_tickers UNION ALL BY NAME FROM raw_open_interest)
GROUP BY ALL
