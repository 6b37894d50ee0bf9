, priced AS (
    SELECT trade_id, product_sk, trade_type, amount, quantity, CAST(amount AS DOUBLE) / quantity AS unit_price, ln(CAST(amount AS DOUBLE) / quantity) AS x
    FROM fact_trade WHERE amount > 0 AND quantity > 0
), centred AS (
    SELECT *, median(x) OVER (PARTITION BY product_sk, trade_type) AS m, count(*) OVER (PARTITION BY product_sk, trade_type) AS n FROM priced
), spread AS (
    SELECT *, median(abs(x - m)) OVER (PARTITION BY product_sk, trade_type) AS d FROM centred
)
SELECT s.trade_id, p.product_id, s.trade_type, s.amount, s.quantity, s.unit_price, exp(s.m) AS usual_price, (s.x - s.m) / s.d AS score
FROM spread s JOIN dim_product p USING (product_sk)
WHERE s.n >= 20 AND s.d >= 1e-9 AND abs(s.x - s.m) / s.d > 5
