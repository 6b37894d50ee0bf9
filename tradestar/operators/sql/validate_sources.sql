-- Rows breaking each declared rule of the nine source tables, rules with no breaks left out.
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations
FROM (
    SELECT 'blocs' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM blocs WHERE id IS NULL
    UNION ALL SELECT 'blocs' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) AS violations FROM blocs WHERE name IS NULL
    UNION ALL SELECT 'blocs', 'id', 'unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM blocs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'blocs', 'name', 'type_limit', count(*) FROM blocs WHERE length(name) > 100
    UNION ALL SELECT 'categories' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM categories WHERE id IS NULL
    UNION ALL SELECT 'categories' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) AS violations FROM categories WHERE name IS NULL
    UNION ALL SELECT 'categories', 'id', 'unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM categories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'categories', 'name', 'type_limit', count(*) FROM categories WHERE length(name) > 255
    UNION ALL SELECT 'currencies' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM currencies WHERE id IS NULL
    UNION ALL SELECT 'currencies' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) AS violations FROM currencies WHERE name IS NULL
    UNION ALL SELECT 'currencies' AS table_name, 'code' AS column_name, 'not_null' AS rule, count(*) AS violations FROM currencies WHERE code IS NULL
    UNION ALL SELECT 'currencies', 'id', 'unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM currencies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'currencies', 'name', 'type_limit', count(*) FROM currencies WHERE length(name) > 255
    UNION ALL SELECT 'currencies', 'code', 'type_limit', count(*) FROM currencies WHERE length(code) > 10
    UNION ALL SELECT 'trade_types' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM trade_types WHERE id IS NULL
    UNION ALL SELECT 'trade_types' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) AS violations FROM trade_types WHERE name IS NULL
    UNION ALL SELECT 'trade_types', 'id', 'unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM trade_types WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'trade_types', 'name', 'type_limit', count(*) FROM trade_types WHERE length(name) > 10
    UNION ALL SELECT 'transports' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM transports WHERE id IS NULL
    UNION ALL SELECT 'transports' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) AS violations FROM transports WHERE name IS NULL
    UNION ALL SELECT 'transports', 'id', 'unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM transports WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'transports', 'name', 'type_limit', count(*) FROM transports WHERE length(name) > 50
    UNION ALL SELECT 'countries' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM countries WHERE id IS NULL
    UNION ALL SELECT 'countries' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) AS violations FROM countries WHERE name IS NULL
    UNION ALL SELECT 'countries' AS table_name, 'iso_code' AS column_name, 'not_null' AS rule, count(*) AS violations FROM countries WHERE iso_code IS NULL
    UNION ALL SELECT 'countries' AS table_name, 'bloc_id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM countries WHERE bloc_id IS NULL
    UNION ALL SELECT 'countries', 'id', 'unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM countries WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'countries', 'iso_code', 'unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM countries WHERE iso_code IS NOT NULL GROUP BY iso_code HAVING count(*) > 1)
    UNION ALL SELECT 'countries', 'name', 'type_limit', count(*) FROM countries WHERE length(name) > 100
    UNION ALL SELECT 'countries', 'iso_code', 'type_limit', count(*) FROM countries WHERE length(iso_code) > 3
    UNION ALL SELECT 'products' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM products WHERE id IS NULL
    UNION ALL SELECT 'products' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) AS violations FROM products WHERE name IS NULL
    UNION ALL SELECT 'products' AS table_name, 'category_id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM products WHERE category_id IS NULL
    UNION ALL SELECT 'products' AS table_name, 'tariff_code' AS column_name, 'not_null' AS rule, count(*) AS violations FROM products WHERE tariff_code IS NULL
    UNION ALL SELECT 'products', 'id', 'unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'products', 'tariff_code', 'unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM products WHERE tariff_code IS NOT NULL GROUP BY tariff_code HAVING count(*) > 1)
    UNION ALL SELECT 'products', 'name', 'type_limit', count(*) FROM products WHERE length(name) > 255
    UNION ALL SELECT 'products', 'tariff_code', 'type_limit', count(*) FROM products WHERE length(tariff_code) > 10
    UNION ALL SELECT 'exchange_rates' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM exchange_rates WHERE id IS NULL
    UNION ALL SELECT 'exchange_rates' AS table_name, 'rate_date' AS column_name, 'not_null' AS rule, count(*) AS violations FROM exchange_rates WHERE rate_date IS NULL
    UNION ALL SELECT 'exchange_rates' AS table_name, 'from_currency_id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM exchange_rates WHERE from_currency_id IS NULL
    UNION ALL SELECT 'exchange_rates' AS table_name, 'to_currency_id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM exchange_rates WHERE to_currency_id IS NULL
    UNION ALL SELECT 'exchange_rates' AS table_name, 'rate' AS column_name, 'not_null' AS rule, count(*) AS violations FROM exchange_rates WHERE rate IS NULL
    UNION ALL SELECT 'exchange_rates', 'id', 'unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM exchange_rates WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'exchange_rates', 'rate_date,from_currency_id,to_currency_id', 'unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM exchange_rates WHERE rate_date IS NOT NULL AND from_currency_id IS NOT NULL AND to_currency_id IS NOT NULL GROUP BY rate_date, from_currency_id, to_currency_id HAVING count(*) > 1)
    UNION ALL SELECT 'exchange_rates', 'rate', 'type_limit', count(*) FROM exchange_rates WHERE abs(rate) >= 1000000
    UNION ALL SELECT 'trades' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM trades WHERE id IS NULL
    UNION ALL SELECT 'trades' AS table_name, 'type_id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM trades WHERE type_id IS NULL
    UNION ALL SELECT 'trades' AS table_name, 'origin_id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM trades WHERE origin_id IS NULL
    UNION ALL SELECT 'trades' AS table_name, 'destination_id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM trades WHERE destination_id IS NULL
    UNION ALL SELECT 'trades' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM trades WHERE product_id IS NULL
    UNION ALL SELECT 'trades' AS table_name, 'amount' AS column_name, 'not_null' AS rule, count(*) AS violations FROM trades WHERE amount IS NULL
    UNION ALL SELECT 'trades' AS table_name, 'quantity' AS column_name, 'not_null' AS rule, count(*) AS violations FROM trades WHERE quantity IS NULL
    UNION ALL SELECT 'trades' AS table_name, 'transport_id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM trades WHERE transport_id IS NULL
    UNION ALL SELECT 'trades' AS table_name, 'rate_id' AS column_name, 'not_null' AS rule, count(*) AS violations FROM trades WHERE rate_id IS NULL
    UNION ALL SELECT 'trades', 'id', 'unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM trades WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'trades', 'amount', 'type_limit', count(*) FROM trades WHERE abs(amount) >= 10000000000000
    UNION ALL SELECT 'countries', 'bloc_id', 'foreign_key', count(*) FROM countries WHERE bloc_id IS NOT NULL AND bloc_id NOT IN (SELECT id FROM blocs)
    UNION ALL SELECT 'products', 'category_id', 'foreign_key', count(*) FROM products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories)
    UNION ALL SELECT 'exchange_rates', 'from_currency_id', 'foreign_key', count(*) FROM exchange_rates WHERE from_currency_id IS NOT NULL AND from_currency_id NOT IN (SELECT id FROM currencies)
    UNION ALL SELECT 'exchange_rates', 'to_currency_id', 'foreign_key', count(*) FROM exchange_rates WHERE to_currency_id IS NOT NULL AND to_currency_id NOT IN (SELECT id FROM currencies)
    UNION ALL SELECT 'trades', 'type_id', 'foreign_key', count(*) FROM trades WHERE type_id IS NOT NULL AND type_id NOT IN (SELECT id FROM trade_types)
    UNION ALL SELECT 'trades', 'origin_id', 'foreign_key', count(*) FROM trades WHERE origin_id IS NOT NULL AND origin_id NOT IN (SELECT id FROM countries)
    UNION ALL SELECT 'trades', 'destination_id', 'foreign_key', count(*) FROM trades WHERE destination_id IS NOT NULL AND destination_id NOT IN (SELECT id FROM countries)
    UNION ALL SELECT 'trades', 'product_id', 'foreign_key', count(*) FROM trades WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
    UNION ALL SELECT 'trades', 'transport_id', 'foreign_key', count(*) FROM trades WHERE transport_id IS NOT NULL AND transport_id NOT IN (SELECT id FROM transports)
    UNION ALL SELECT 'trades', 'rate_id', 'foreign_key', count(*) FROM trades WHERE rate_id IS NOT NULL AND rate_id NOT IN (SELECT id FROM exchange_rates)
)
WHERE violations > 0
