SELECT id, rate_date, from_code, to_code, rate, CAST(tier AS INTEGER) AS tier FROM resolved_rates
