-- The records on which the lenient and the strict reading disagree.
SELECT record_id, exchange,
       coalesce(lenient, 8)::TINYINT AS lenient_h, coalesce(strictly, 8)::TINYINT AS strict_h,
       strictly IS NULL AS strict_defaulted,
       if(isfinite(funding_rate), funding_rate * (8760e0 / lenient_h), NULL) AS lenient_apy,
       if(isfinite(funding_rate), funding_rate * (8760e0 / strict_h), NULL) AS strict_apy
FROM raw_rates JOIN ${stated_intervals} USING (record_id)
WHERE lenient_h <> strict_h
