-- The hours that each rate record's info states, read leniently and strictly; null if it doesn't.
WITH candidates AS (
    SELECT record_id, priority, hours,
           json_type(if(json_valid(info), info, '{}'), '/' || name) AS kind,
           json_extract_string(if(json_valid(info), info, '{}'), '/' || name) AS stated,
           coalesce(CASE WHEN kind = 'BOOLEAN' THEN (stated = 'true')::INT
                         WHEN kind <> 'VARCHAR' OR regexp_full_match(stated, ' *[+-]?[0-9]+ *')
                             THEN trunc(try_cast(stated AS DOUBLE)) END = hours, false) AS as_number
    FROM raw_rates,
         (VALUES (1, 'interval'), (2, 'fundingIntervalHours'), (3, 'fundingInterval'),
                 (4, 'funding_interval_hours')) AS keys(priority, name),
         (VALUES (1), (2), (4), (8)) AS intervals(hours))
SELECT record_id,
       first(hours ORDER BY priority, as_number DESC, hours) FILTER (
           as_number OR regexp_matches(lower(stated), hours || '(h| hour)'))::TINYINT AS lenient,
       first(hours ORDER BY priority, as_number DESC, hours) FILTER (
           as_number OR regexp_matches(lower(stated), '(^|[^0-9.])' || hours || '(h| hour)')
       )::TINYINT AS strictly
FROM candidates
GROUP BY record_id
