SELECT from_code, to_code, rate, total_amount, year, month, day, trade_type
FROM (SELECT date_sk, trade_type, CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount
      FROM fact_trade GROUP BY date_sk, trade_type) AS daily
JOIN (SELECT DISTINCT date_sk, trade_type, from_code, to_code, rate
      FROM fact_trade JOIN dim_exchange_rate USING (rate_sk)) AS traded USING (date_sk, trade_type)
JOIN dim_date USING (date_sk)
