-- The last row that announced each past payout.
SELECT DISTINCT ON (exchange, symbol_canonical, next_funding_ts) *
FROM ${finite_rows}
WHERE funding_rate IS NOT NULL AND next_funding_ts > ts_utc
  AND next_funding_ts <= ts_utc + INTERVAL 8 HOUR AND next_funding_ts <= ${newest_tick}
ORDER BY ts_utc DESC, funding_rate DESC, predicted_rate DESC NULLS LAST
