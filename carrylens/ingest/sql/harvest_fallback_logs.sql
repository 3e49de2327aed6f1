-- The field names in the payloads logged with interval fallbacks.
WITH fallbacks AS (
    SELECT exchange, logged_at, split_part(rest, ' info=', 1) AS symbol,
           regexp_extract_all(rest[instr(rest, ' info='):], '''(\w+)'':', 1) AS names
    FROM ${logged_events}
    WHERE event = 'interval.fallback'
      AND starts_with(rest, ' symbol=') AND contains(rest, ' info='))
SELECT exchange, field, count(*) AS line_count, count(DISTINCT symbol) AS symbols,
       max(logged_at) AS last_ts
FROM (SELECT *, unnest(if(len(names) = 0, [''], list_distinct(names))) AS field FROM fallbacks)
GROUP BY ALL
