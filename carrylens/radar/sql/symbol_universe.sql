-- The live symbols, and whether the history knows them.
SELECT DISTINCT symbol_canonical,
       symbol_canonical IN (SELECT symbol_canonical FROM funding) AS has_history
FROM ${live_snapshot}
ORDER BY symbol_canonical
