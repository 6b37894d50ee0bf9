SELECT d.year, o.bloc AS origin_bloc, p.category, f.trade_type, count(*) AS trade_count,
       CAST(sum(f.quantity) AS BIGINT) AS volume, CAST(sum(f.amount) AS DECIMAL(25, 2)) AS total_amount
FROM fact_trade f
JOIN dim_date d ON d.date_sk = f.date_sk
JOIN dim_country o ON o.country_sk = f.origin_sk
JOIN dim_product p ON p.product_sk = f.product_sk
GROUP BY CUBE (d.year, o.bloc, p.category, f.trade_type)
