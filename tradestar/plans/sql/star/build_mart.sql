SELECT 'dim_product' AS table_name, count(*) AS row_count FROM dim_product
UNION ALL SELECT 'dim_transport', count(*) FROM dim_transport
UNION ALL SELECT 'dim_country', count(*) FROM dim_country
UNION ALL SELECT 'dim_exchange_rate', count(*) FROM dim_exchange_rate
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_trade', count(*) FROM fact_trade
