-- Size of the live snapshot, and its age at the first whole minute after the last poll.
SELECT count(*) AS rows_total, count(DISTINCT exchange) AS venues, max(ts_utc) AS newest_ts,
       epoch((SELECT date_trunc('minute', max(ts_utc)) + INTERVAL 1 MINUTE FROM ${last_polls})
             - max(ts_utc)) AS age_s
FROM ${live_snapshot}
