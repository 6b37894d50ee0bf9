SELECT upper(substr(f.trade_type, 1, 1)) || lower(substr(f.trade_type, 2)) || 'ação' AS series,
       t.year, CAST(sum(f.amount) AS DECIMAL(25, 2)) AS total_amount
FROM fact_trade f JOIN dim_date t ON t.date_sk = f.date_sk
GROUP BY ALL
