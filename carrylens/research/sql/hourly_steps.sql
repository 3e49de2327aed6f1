-- Each close beside the same series' close of the hour before.
WITH closes AS ${hourly_closes}
SELECT later.*, earlier.apy_close AS apy_before
FROM closes later
JOIN closes earlier ON earlier.exchange = later.exchange
                   AND earlier.symbol_canonical = later.symbol_canonical
                   AND earlier.hour_start + INTERVAL 1 HOUR = later.hour_start
