SELECT coalesce(i.product, e.product) AS product,
       coalesce(i.volume, 0) AS import_volume, coalesce(e.volume, 0) AS export_volume
FROM (SELECT p.product, CAST(sum(f.quantity) AS BIGINT) AS volume
      FROM fact_trade f JOIN dim_product p ON p.product_sk = f.product_sk
      WHERE f.trade_type = 'IMPORT' GROUP BY p.product) i
FULL OUTER JOIN
     (SELECT p.product, CAST(sum(f.quantity) AS BIGINT) AS volume
      FROM fact_trade f JOIN dim_product p ON p.product_sk = f.product_sk
      WHERE f.trade_type = 'EXPORT' GROUP BY p.product) e
ON i.product = e.product
