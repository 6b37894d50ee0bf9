SELECT CAST(rank AS INTEGER) AS rank, country, total_amount
FROM (SELECT row_number() OVER (ORDER BY total_amount DESC, country) AS rank, country,
             total_amount
      FROM (SELECT c.country, CAST(sum(f.amount) AS DECIMAL(25, 2)) AS total_amount
            FROM fact_trade f JOIN dim_country c ON c.country_sk = f.origin_sk
            WHERE f.trade_type = 'EXPORT' GROUP BY c.country))
WHERE rank <= 10
