SELECT p.product, CAST(sum(f.quantity) AS BIGINT) AS volume
FROM fact_trade f JOIN dim_product p ON p.product_sk = f.product_sk
WHERE f.trade_type = 'EXPORT'
GROUP BY p.product
