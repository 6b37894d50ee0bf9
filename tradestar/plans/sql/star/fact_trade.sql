SELECT * FROM fact_trade
