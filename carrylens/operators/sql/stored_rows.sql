-- The funding table with its times as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(ts_utc)) AS ts_utc,
                  make_timestamp(epoch_us(next_funding_ts)) AS next_funding_ts)
FROM funding
