, usd_by_rate AS (
    SELECT r.rate_sk, q.from_code AS code, q.rate
    FROM dim_exchange_rate r
    JOIN quotes q ON q.to_code = 'USD' AND q.quote_date BETWEEN r.rate_date - 7 AND r.rate_date
    QUALIFY row_number() OVER (PARTITION BY r.rate_sk, q.from_code ORDER BY q.quote_date DESC) = 1
)
SELECT v.year, v.country, v.trade_type, count(*) AS trade_count, count(v.factor) AS converted_count,
       CAST(round(coalesce(sum(CAST(v.amount AS DECIMAL(20, 2)) * CAST(v.factor AS DECIMAL(18, 8))), 0), 2) AS DECIMAL(28, 2)) AS total_usd
FROM (SELECT d.year, o.country, f.trade_type, f.amount,
             coalesce(CASE WHEN r.from_code = 'USD' THEN 1 ELSE a.rate END, CASE WHEN cc.currency_code = 'USD' THEN 1 ELSE b.rate END) AS factor
      FROM fact_trade f
      JOIN dim_date d ON d.date_sk = f.date_sk
      JOIN dim_country o ON o.country_sk = f.origin_sk
      JOIN dim_exchange_rate r ON r.rate_sk = f.rate_sk
      LEFT JOIN country_currency cc ON cc.iso_code = r.from_code
      LEFT JOIN usd_by_rate a ON a.rate_sk = r.rate_sk AND a.code = r.from_code
      LEFT JOIN usd_by_rate b ON b.rate_sk = r.rate_sk AND b.code = cc.currency_code) v
GROUP BY v.year, v.country, v.trade_type
