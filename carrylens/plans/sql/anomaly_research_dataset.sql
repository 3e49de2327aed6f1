-- Each episode with its wave, and the basis and payout reversions that lie within it.
WITH quotes AS ${finite_rows}, reversions AS ${post_payout_reversion}
SELECT e.exchange, e.symbol_canonical, e.start_ts, e.end_ts, peak_apy, duration_s, censored,
       first_venue, epoch(e.start_ts - w.start_ts) AS wave_delay_s, mean_basis_bps, payouts,
       mean_reverted_share
FROM ${anomaly_half_life} e
JOIN ${anomaly_waves} w ON w.symbol_canonical = e.symbol_canonical AND w.direction = e.direction
                       AND e.start_ts BETWEEN w.start_ts AND w.end_ts,
LATERAL (SELECT avg((mark_price - index_price) / index_price * 10000) AS mean_basis_bps
         FROM quotes q
         WHERE q.exchange = e.exchange AND q.symbol_canonical = e.symbol_canonical
           AND q.ts_utc BETWEEN e.start_ts AND e.end_ts
           AND q.apy_norm IS NOT NULL AND mark_price > 0 AND index_price > 0),
LATERAL (SELECT count(*) AS payouts, avg(reverted_share) AS mean_reverted_share
         FROM reversions r
         WHERE r.exchange = e.exchange AND r.symbol_canonical = e.symbol_canonical
           AND r.before_ts BETWEEN e.start_ts AND e.end_ts)
