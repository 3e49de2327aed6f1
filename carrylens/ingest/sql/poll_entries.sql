-- The entries of the readable responses, each with a map of its fields that spell finite numbers.
WITH entries AS (
    SELECT poll_id, exchange, poll_ts_ms, feed, e.key AS symbol_key,
           e.type = 'OBJECT' AS is_object, if(is_object, e.value, '{}'::JSON) AS entry
    FROM ${poll_bodies}, json_each(if(readable, body, '{}')) e),
numeric_fields AS (
    SELECT poll_id, feed, symbol_key, f.key AS name, trim(f.value::VARCHAR, '"') AS spelled
    FROM entries, json_each(entry) f
    WHERE regexp_full_match(spelled, '[-+.0-9eE ]+') AND isfinite(try_cast(spelled AS DOUBLE)))
SELECT *, if(json_type(entry, '/symbol') = 'VARCHAR', entry ->> 'symbol', NULL) AS symbol
FROM entries
LEFT JOIN (SELECT poll_id, feed, symbol_key,
                  map_from_entries(list((name, try_cast(spelled AS DOUBLE)))) AS numbers
           FROM numeric_fields GROUP BY ALL) USING (poll_id, feed, symbol_key)
