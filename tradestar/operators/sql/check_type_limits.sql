SELECT DISTINCT * FROM (
    SELECT 'blocs' AS table_name, 'name' AS column_name, id, name AS value FROM blocs WHERE length(name) > 100
    UNION ALL SELECT 'categories', 'name', id, name FROM categories WHERE length(name) > 255
    UNION ALL SELECT 'currencies', 'name', id, name FROM currencies WHERE length(name) > 255
    UNION ALL SELECT 'currencies', 'code', id, code FROM currencies WHERE length(code) > 10
    UNION ALL SELECT 'trade_types', 'name', id, name FROM trade_types WHERE length(name) > 10
    UNION ALL SELECT 'transports', 'name', id, name FROM transports WHERE length(name) > 50
    UNION ALL SELECT 'countries', 'name', id, name FROM countries WHERE length(name) > 100
    UNION ALL SELECT 'countries', 'iso_code', id, iso_code FROM countries WHERE length(iso_code) > 3
    UNION ALL SELECT 'products', 'name', id, name FROM products WHERE length(name) > 255
    UNION ALL SELECT 'products', 'tariff_code', id, tariff_code FROM products WHERE length(tariff_code) > 10
    UNION ALL SELECT 'exchange_rates', 'rate', id, CAST(rate AS VARCHAR) FROM exchange_rates
    WHERE abs(rate) >= 1000000
    UNION ALL SELECT 'trades', 'amount', id, CAST(amount AS VARCHAR) FROM trades
    WHERE abs(amount) >= 10000000000000
)
