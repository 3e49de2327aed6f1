-- The rows that have an APY, numbered within their series from oldest to newest.
SELECT *, row_number() OVER (
           PARTITION BY exchange, symbol_canonical
           ORDER BY ts_utc, funding_rate NULLS FIRST, funding_interval_h,
                    predicted_rate NULLS FIRST, next_funding_ts NULLS FIRST,
                    mark_price NULLS FIRST, index_price NULLS FIRST,
                    open_interest_usd NULLS FIRST, volume_24h_usd NULLS FIRST, apy_norm) AS place
FROM ${finite_rows}
WHERE apy_norm IS NOT NULL
