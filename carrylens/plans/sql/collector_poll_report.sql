-- Usable rates, faults and fallbacks of each poll of an enabled venue, over all its deliveries.
SELECT poll_id, exchange, epoch_ms(poll_ts_ms) AS poll_ts,
       sum(coalesce(usable, 0))::BIGINT AS rows_written, sum(coalesce(faulty, 0))::BIGINT AS faults,
       sum(coalesce(unread, 0))::BIGINT AS fallbacks
FROM polls
LEFT JOIN (SELECT poll_id, count(*) AS usable, count(*) - count(stated_h) AS unread
           FROM ${collected_rates} GROUP BY poll_id) USING (poll_id)
LEFT JOIN (SELECT poll_id, count(*) AS faulty FROM ${quarantine_bad_payloads}
           GROUP BY poll_id) USING (poll_id)
WHERE exchange IN (SELECT exchange FROM venues WHERE enabled)
GROUP BY ALL
