-- The funding that each replayed alert's pair settled within three epochs, less its costs.
WITH alerts AS (
    SELECT as_of, symbol_canonical, short_venue, long_venue, breakeven_epochs,
           as_of + to_hours(3 * binding_interval_h) AS hold_until
    FROM ${replay_breakeven}
    WHERE breakeven_epochs <= 3)
SELECT a.*, count(*) FILTER (exchange = short_venue) AS short_payouts,
       count(*) FILTER (exchange = long_venue) AS long_payouts,
       round(sum(if(exchange = short_venue, settled_rate, 0))
             - sum(if(exchange = long_venue, settled_rate, 0)) - 25e-4, 10) AS net_carry,
       net_carry >= 0 AS repaid
FROM alerts a
LEFT JOIN ${settled_funding} paid
       ON paid.symbol_canonical = a.symbol_canonical
      AND payout_ts > as_of AND payout_ts <= hold_until
WHERE hold_until <= ${newest_tick}
GROUP BY as_of, a.symbol_canonical, short_venue, long_venue, breakeven_epochs, hold_until
