SELECT o.bloc AS origin_bloc, d.bloc AS destination_bloc, f.trade_type,
       count(*) AS trade_count, CAST(sum(f.amount) AS DECIMAL(25, 2)) AS total_amount
FROM fact_trade f
JOIN dim_country o ON o.country_sk = f.origin_sk
JOIN dim_country d ON d.country_sk = f.destination_sk
GROUP BY ALL
