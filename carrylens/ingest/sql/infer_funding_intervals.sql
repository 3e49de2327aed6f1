-- Each rate record's interval, 8 hours unless stated.
SELECT record_id, coalesce(lenient, 8)::TINYINT AS funding_interval_h, lenient IS NULL AS defaulted
FROM ${stated_intervals}
