-- Unreadable responses and unusable entries, with their reasons.
SELECT poll_id, feed, '' AS symbol_key, exchange, 'bad_body' AS reason
FROM ${poll_bodies}
WHERE NOT readable
UNION ALL
SELECT poll_id, feed, symbol_key, exchange,
       CASE WHEN NOT is_object THEN 'not_object'
            WHEN feed <> 'rates' THEN NULL
            WHEN symbol IS NULL THEN 'no_symbol'
            WHEN (entry ->> 'fundingRate') IS NULL THEN 'no_rate'
            WHEN numbers['fundingRate'] IS NULL THEN 'bad_rate' END AS reason
FROM ${poll_entries}
WHERE reason IS NOT NULL
