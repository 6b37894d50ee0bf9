SELECT o.bloc, make_date(t.year, t.month, t.day) AS full_date,
       CAST(sum(f.amount) AS DECIMAL(25, 2)) AS total_amount
FROM fact_trade f
JOIN dim_country o ON o.country_sk = f.origin_sk
JOIN dim_country d ON d.country_sk = f.destination_sk
JOIN dim_date t ON t.date_sk = f.date_sk
WHERE f.trade_type = 'EXPORT'
GROUP BY ALL
