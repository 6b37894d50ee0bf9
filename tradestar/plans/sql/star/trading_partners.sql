SELECT o.country, d.country AS partner, CAST(sum(f.amount) AS DECIMAL(25, 2)) AS total_amount,
       f.trade_type
FROM fact_trade f
JOIN dim_country o ON o.country_sk = f.origin_sk
JOIN dim_country d ON d.country_sk = f.destination_sk
GROUP BY o.country, d.country, f.trade_type
