-- The canonical rows of each enabled venue's last tick.
SELECT * FROM ${canonicalize_feeds}
SEMI JOIN ${last_polls} USING (exchange, ts_utc)
WHERE exchange IN (SELECT exchange FROM venues WHERE enabled)
