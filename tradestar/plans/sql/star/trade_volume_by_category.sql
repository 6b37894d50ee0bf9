SELECT p.category, f.trade_type, count(*) AS trade_count,
       CAST(sum(f.quantity) AS BIGINT) AS volume,
       CAST(sum(f.amount) AS DECIMAL(25, 2)) AS total_amount
FROM fact_trade f JOIN dim_product p ON p.product_sk = f.product_sk
GROUP BY p.category, f.trade_type
