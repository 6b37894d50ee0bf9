, dated AS (
    SELECT d.year, d.month, c.country, f.trade_type, f.amount, f.product_sk
    FROM fact_trade f JOIN dim_date d USING (date_sk) JOIN dim_country c ON c.country_sk = f.origin_sk
), months AS (SELECT DISTINCT year, month FROM dated),
calendar AS (SELECT y.year, m.month FROM (SELECT year, max(month) AS last FROM months GROUP BY year) y JOIN range(1, 13) m(month) ON m.month <= y.last)
SELECT c.year, CAST(c.month AS INTEGER) AS month, t.country, t.trade_type,
       CAST(coalesce(sum(t.amount) FILTER (t.month = c.month), 0) AS DECIMAL(25, 2)) AS month_amount,
       CAST(sum(t.amount) AS DECIMAL(25, 2)) AS ytd_amount, count(*) AS ytd_count, count(DISTINCT t.product_sk) AS ytd_products
FROM calendar c JOIN dated t ON t.year = c.year AND t.month <= c.month
GROUP BY c.year, c.month, t.country, t.trade_type
