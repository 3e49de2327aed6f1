-- The active, linear, USDT-settled swaps of each venue.
SELECT DISTINCT exchange, m ->> 'symbol' AS symbol
FROM (SELECT exchange, if(json_valid(market), market, '{}')::JSON AS m FROM markets)
WHERE json_type(m, '/symbol') = 'VARCHAR'
  AND (m -> 'swap')::VARCHAR = 'true'
  AND (m -> 'linear')::VARCHAR = 'true'
  AND (m ->> 'settle') = 'USDT'
  AND (NOT json_exists(m, '/active') OR (m -> 'active')::VARCHAR = 'true')
