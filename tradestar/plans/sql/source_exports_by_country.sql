WITH distinct_trades AS (SELECT DISTINCT * FROM trades),
single_row_ids AS (SELECT id FROM distinct_trades GROUP BY id HAVING count(*) = 1),
clean_trades AS (SELECT d.* FROM distinct_trades d JOIN single_row_ids s ON s.id = d.id)
SELECT c.name AS country,
       CAST(coalesce((SELECT sum(t.amount) FROM clean_trades t
                      JOIN trade_types tt ON tt.id = t.type_id
                      JOIN countries c2 ON c2.id = t.origin_id
                      WHERE tt.name = 'EXPORT' AND c2.name = c.name), 0) AS DECIMAL(28, 2))
           AS total_amount
FROM (SELECT DISTINCT name FROM countries) c
