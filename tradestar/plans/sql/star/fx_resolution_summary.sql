SELECT CAST(tier AS INTEGER) AS tier, count(*) AS rate_rows FROM resolved_rates GROUP BY tier
