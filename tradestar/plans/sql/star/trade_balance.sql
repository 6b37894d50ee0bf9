SELECT country, year, CAST(coalesce(sum(amount) FILTER (side = 'EXPORT'), 0) AS DECIMAL(25, 2)) AS exports,
       CAST(coalesce(sum(amount) FILTER (side = 'IMPORT'), 0) AS DECIMAL(25, 2)) AS imports,
       CAST(sum(CASE side WHEN 'EXPORT' THEN amount ELSE -amount END) AS DECIMAL(26, 2)) AS balance
FROM (SELECT c.country, d.year, 'EXPORT' AS side, f.amount
      FROM fact_trade f JOIN dim_country c ON c.country_sk = f.origin_sk JOIN dim_date d USING (date_sk)
      WHERE f.trade_type = 'EXPORT'
      UNION ALL
      SELECT c.country, d.year, 'IMPORT', f.amount
      FROM fact_trade f JOIN dim_country c ON c.country_sk = f.destination_sk JOIN dim_date d USING (date_sk)
      WHERE f.trade_type = 'IMPORT')
GROUP BY country, year
