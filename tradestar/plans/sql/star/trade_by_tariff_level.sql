SELECT digits, CASE WHEN regexp_full_match(replace(p.tariff_code, '.', ''), '[0-9]{8}')
                    THEN left(replace(p.tariff_code, '.', ''), digits) ELSE '' END AS code,
       f.trade_type, count(DISTINCT p.product_id) AS product_count, count(*) AS trade_count,
       CAST(sum(f.quantity) AS BIGINT) AS volume, CAST(sum(f.amount) AS DECIMAL(25, 2)) AS total_amount
FROM fact_trade f
JOIN dim_product p ON p.product_sk = f.product_sk
CROSS JOIN (VALUES (2), (4), (6), (8)) AS level (digits)
GROUP BY ALL
