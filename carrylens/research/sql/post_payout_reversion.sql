-- The last reading in the hour before each payout, and the first from one to two hours after it.
WITH seen AS ${readings},
payouts AS (
    SELECT DISTINCT exchange, symbol_canonical, next_funding_ts AS payout_ts FROM ${stored_rows})
SELECT p.*, b.ts_utc AS before_ts, a.ts_utc AS after_ts,
       b.apy_norm AS apy_before, a.apy_norm AS apy_after, a.apy_norm - b.apy_norm AS apy_change,
       abs(b.apy_norm) >= 0.5 AS anomalous,
       if(anomalous, (b.apy_norm - a.apy_norm) / b.apy_norm, NULL) AS reverted_share
FROM payouts p
ASOF JOIN seen b ON b.exchange = p.exchange AND b.symbol_canonical = p.symbol_canonical
                AND b.ts_utc < payout_ts
ASOF JOIN seen a ON a.exchange = p.exchange AND a.symbol_canonical = p.symbol_canonical
                AND a.ts_utc >= payout_ts + INTERVAL 1 HOUR
WHERE b.ts_utc >= payout_ts - INTERVAL 1 HOUR AND a.ts_utc <= payout_ts + INTERVAL 2 HOUR
