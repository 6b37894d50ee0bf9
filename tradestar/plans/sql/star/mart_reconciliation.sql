SELECT coalesce(s.trade_type, f.trade_type) AS trade_type,
       coalesce(s.n, 0) AS source_count, CAST(coalesce(s.amt, 0) AS DECIMAL(28, 2)) AS source_amount,
       coalesce(f.n, 0) AS fact_count, CAST(coalesce(f.amt, 0) AS DECIMAL(28, 2)) AS fact_amount,
       coalesce(s.n, 0) - coalesce(f.n, 0) AS dropped
FROM (SELECT trade_type, count(*) AS n, sum(amount) AS amt FROM fact_candidates GROUP BY 1) s
FULL OUTER JOIN
     (SELECT trade_type, count(*) AS n, sum(amount) AS amt FROM fact_trade GROUP BY 1) f
ON s.trade_type = f.trade_type
