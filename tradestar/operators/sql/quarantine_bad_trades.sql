WITH distinct_trades AS (SELECT DISTINCT * FROM trades),
conflicting AS (SELECT id FROM distinct_trades GROUP BY id HAVING count(*) > 1),
judged AS (
    SELECT t.*,
           CASE
             WHEN t.id IN (SELECT id FROM conflicting) THEN 'conflicting_id'
             WHEN t.type_id IS NULL OR t.origin_id IS NULL OR t.destination_id IS NULL
               OR t.product_id IS NULL OR t.amount IS NULL OR t.quantity IS NULL
               OR t.transport_id IS NULL OR t.rate_id IS NULL THEN 'null_column'
             WHEN t.type_id NOT IN (SELECT id FROM trade_types)
               OR t.origin_id NOT IN (SELECT id FROM countries)
               OR t.destination_id NOT IN (SELECT id FROM countries)
               OR t.product_id NOT IN (SELECT id FROM products)
               OR t.transport_id NOT IN (SELECT id FROM transports)
               OR t.rate_id NOT IN (SELECT id FROM exchange_rates) THEN 'bad_reference'
             WHEN abs(t.amount) >= 10000000000000 THEN 'amount_limit'
           END AS reason
    FROM distinct_trades t
)
SELECT id, type_id, origin_id, destination_id, product_id, amount, quantity, transport_id,
       rate_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM judged
