SELECT partner, total_amount,
       CAST(CAST((20000 * cents + all_cents) // (2 * all_cents) AS DECIMAL(18, 0)) * 0.01
            AS DECIMAL(5, 2)) AS pct
FROM (SELECT partner, total_amount, CAST(total_amount * 100 AS HUGEINT) AS cents,
             CAST(sum(total_amount) OVER () * 100 AS HUGEINT) AS all_cents
      FROM (SELECT d.country AS partner, CAST(sum(f.amount) AS DECIMAL(25, 2)) AS total_amount
            FROM fact_trade f
            JOIN dim_country o ON o.country_sk = f.origin_sk
            JOIN dim_country d ON d.country_sk = f.destination_sk
            WHERE o.country = 'CHINA' AND f.trade_type = 'EXPORT'
            GROUP BY d.country))
