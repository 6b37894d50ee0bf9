SELECT id, rate_date, stored_from_code AS from_code, stored_to_code AS to_code,
       from_code AS repaired_from_code, to_code AS repaired_to_code, stored_rate
FROM resolved_rates
WHERE tier IS NULL
