SELECT child, parent, value, count(*) AS child_rows
FROM (
    SELECT 'countries.bloc_id' AS child, 'blocs.id' AS parent, bloc_id AS value FROM countries
    WHERE bloc_id NOT IN (SELECT id FROM blocs)
    UNION ALL SELECT 'products.category_id', 'categories.id', category_id FROM products
    WHERE category_id NOT IN (SELECT id FROM categories)
    UNION ALL SELECT 'exchange_rates.from_currency_id', 'currencies.id', from_currency_id
    FROM exchange_rates WHERE from_currency_id NOT IN (SELECT id FROM currencies)
    UNION ALL SELECT 'exchange_rates.to_currency_id', 'currencies.id', to_currency_id
    FROM exchange_rates WHERE to_currency_id NOT IN (SELECT id FROM currencies)
    UNION ALL SELECT 'trades.type_id', 'trade_types.id', type_id FROM trades
    WHERE type_id NOT IN (SELECT id FROM trade_types)
    UNION ALL SELECT 'trades.origin_id', 'countries.id', origin_id FROM trades
    WHERE origin_id NOT IN (SELECT id FROM countries)
    UNION ALL SELECT 'trades.destination_id', 'countries.id', destination_id FROM trades
    WHERE destination_id NOT IN (SELECT id FROM countries)
    UNION ALL SELECT 'trades.product_id', 'products.id', product_id FROM trades
    WHERE product_id NOT IN (SELECT id FROM products)
    UNION ALL SELECT 'trades.transport_id', 'transports.id', transport_id FROM trades
    WHERE transport_id NOT IN (SELECT id FROM transports)
    UNION ALL SELECT 'trades.rate_id', 'exchange_rates.id', rate_id FROM trades
    WHERE rate_id NOT IN (SELECT id FROM exchange_rates)
)
GROUP BY ALL
