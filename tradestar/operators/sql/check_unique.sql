SELECT table_name, key_columns, key_value, count(*) AS occurrences
FROM (
    SELECT 'trades' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value FROM trades
    UNION ALL SELECT 'products', 'id', CAST(id AS VARCHAR) FROM products
    UNION ALL SELECT 'products', 'tariff_code', tariff_code FROM products
    UNION ALL SELECT 'countries', 'id', CAST(id AS VARCHAR) FROM countries
    UNION ALL SELECT 'countries', 'iso_code', iso_code FROM countries
    UNION ALL SELECT 'exchange_rates', 'id', CAST(id AS VARCHAR) FROM exchange_rates
    UNION ALL SELECT 'exchange_rates', 'rate_date,from_currency_id,to_currency_id',
              strftime(rate_date, '%Y-%m-%d') || '|' || from_currency_id || '|' || to_currency_id
              FROM exchange_rates
    UNION ALL SELECT 'blocs', 'id', CAST(id AS VARCHAR) FROM blocs
    UNION ALL SELECT 'categories', 'id', CAST(id AS VARCHAR) FROM categories
    UNION ALL SELECT 'currencies', 'id', CAST(id AS VARCHAR) FROM currencies
    UNION ALL SELECT 'trade_types', 'id', CAST(id AS VARCHAR) FROM trade_types
    UNION ALL SELECT 'transports', 'id', CAST(id AS VARCHAR) FROM transports
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
