-- Extreme readings whose two neighbours are calm.
SELECT exchange, symbol_canonical, ts_utc, apy_norm,
       lag(apy_norm) OVER series AS previous_apy, lead(apy_norm) OVER series AS next_apy,
       epoch(lead(ts_utc) OVER series - lag(ts_utc) OVER series) AS span_s
FROM ${readings}
WINDOW series AS (PARTITION BY exchange, symbol_canonical ORDER BY ts_utc)
QUALIFY abs(apy_norm) >= 0.5 AND abs(previous_apy) < 0.5 AND abs(next_apy) < 0.5
