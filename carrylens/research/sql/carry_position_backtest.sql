-- Each alert's exit; the chain of those that found their symbol free; and what each one earned.
WITH RECURSIVE legs AS MATERIALIZED ${replayed_legs},
alerts AS MATERIALIZED (
    SELECT symbol_canonical, as_of AS entry_ts, short_venue, long_venue,
           (SELECT min(s.as_of) FROM legs s JOIN legs l USING (symbol_canonical, as_of)
            WHERE s.symbol_canonical = a.symbol_canonical AND s.exchange = short_venue
              AND l.exchange = long_venue AND s.as_of > a.as_of
              AND s.apy_norm <= l.apy_norm) AS closed_ts,
           lag(as_of) OVER (PARTITION BY symbol_canonical ORDER BY as_of) AS previous_ts
    FROM ${replay_breakeven} a
    WHERE breakeven_epochs <= 3),
taken AS (
    SELECT * FROM alerts WHERE previous_ts IS NULL
    UNION ALL
    SELECT alerts.* FROM alerts JOIN taken USING (symbol_canonical)
    WHERE alerts.entry_ts >= taken.closed_ts AND alerts.previous_ts < taken.closed_ts),
prices AS (SELECT * FROM ${finite_rows} WHERE mark_price > 0),
sides AS (
    SELECT *,
           (SELECT coalesce(sum(funding_rate), 0) FROM ${settlements} s
            WHERE s.exchange = venue AND s.symbol_canonical = p.symbol_canonical
              AND next_funding_ts > entry_ts AND next_funding_ts <= exit_ts) AS settled,
           (SELECT last(mark_price ORDER BY ts_utc, mark_price)
                   / last(mark_price ORDER BY ts_utc, mark_price) FILTER (is_before)
            FROM (SELECT ts_utc, mark_price, ts_utc <= entry_ts AS is_before FROM prices
                  WHERE exchange = venue AND symbol_canonical = p.symbol_canonical
                    AND ts_utc <= exit_ts)) AS ratio
    FROM (SELECT *, coalesce(closed_ts, ${newest_tick}) AS exit_ts,
                 unnest([short_venue, long_venue]) AS venue FROM taken) p)
SELECT symbol_canonical, entry_ts, s.exit_ts, s.short_venue, s.long_venue,
       s.closed_ts IS NULL AS still_open, s.settled - l.settled AS carry,
       l.ratio - s.ratio AS price_drift, carry + price_drift - 25e-4 AS net_return
FROM sides s JOIN sides l USING (symbol_canonical, entry_ts)
WHERE s.venue = s.short_venue AND l.venue = l.long_venue
