WITH distinct_trades AS (SELECT DISTINCT * FROM trades),
single_row_ids AS (SELECT id FROM distinct_trades GROUP BY id HAVING count(*) = 1),
clean_trades AS (SELECT d.* FROM distinct_trades d JOIN single_row_ids s ON s.id = d.id)
SELECT p.name AS product, CAST(coalesce(sum(t.quantity), 0) AS BIGINT) AS volume
FROM clean_trades t
JOIN trade_types tt ON tt.id = t.type_id
JOIN products p ON p.id = t.product_id
WHERE tt.name = 'EXPORT'
GROUP BY p.name
