SELECT * FROM fact_trade
WHERE NOT EXISTS (
    SELECT 1 FROM dim_country c JOIN countries s ON s.id = c.country_id
    WHERE s.bloc_id = 7 AND c.country_sk IN (fact_trade.origin_sk, fact_trade.destination_sk))
