, yearly AS (
    SELECT p.category, f.product_sk, f.trade_type, d.year, sum(f.amount) AS v, sum(f.quantity) AS q
    FROM fact_trade f JOIN dim_date d USING (date_sk) JOIN dim_product p USING (product_sk)
    GROUP BY ALL
), changes AS (
    SELECT n.category, n.trade_type, n.year, CAST(sum(n.v) AS DECIMAL(25, 2)) AS total_amount, count(o.v) AS matched_products,
           sqrt(sum(CAST(n.v AS DOUBLE) / n.q * o.q) / sum(CAST(o.v AS DOUBLE))
                * sum(CAST(n.v AS DOUBLE)) FILTER (o.v IS NOT NULL) / sum(CAST(o.v AS DOUBLE) / o.q * n.q)) AS price_change,
           sum(CAST(n.v AS DOUBLE)) FILTER (o.v IS NOT NULL) / sum(CAST(o.v AS DOUBLE)) AS value_change
    FROM yearly n LEFT JOIN yearly o
      ON o.product_sk = n.product_sk AND o.trade_type IS NOT DISTINCT FROM n.trade_type AND o.year = n.year - 1
     AND n.v > 0 AND n.q > 0 AND o.v > 0 AND o.q > 0
    GROUP BY n.category, n.trade_type, n.year
)
SELECT category, trade_type, year, total_amount, matched_products, price_change, value_change / price_change AS volume_change,
       100 * (SELECT exp(sum(ln(coalesce(e.price_change, 1)))) FROM changes e
              WHERE e.category IS NOT DISTINCT FROM c.category AND e.trade_type IS NOT DISTINCT FROM c.trade_type AND e.year <= c.year) AS price_index
FROM changes c
