-- The history with the normalized feeds upserted, and whether a fetched row replaced others.
WITH target AS ${stored_rows},
fetched AS (
    SELECT DISTINCT ON (exchange, symbol_canonical, ts_utc) *
    FROM ${canonicalize_feeds}
    ORDER BY funding_rate DESC, funding_interval_h DESC)
SELECT *, NULL AS replaced
FROM target ANTI JOIN fetched USING (exchange, symbol_canonical, ts_utc)
UNION ALL
SELECT *, true FROM fetched SEMI JOIN target USING (exchange, symbol_canonical, ts_utc)
UNION ALL
SELECT *, false FROM fetched ANTI JOIN target USING (exchange, symbol_canonical, ts_utc)
