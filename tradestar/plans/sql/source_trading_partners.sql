WITH distinct_trades AS (SELECT DISTINCT * FROM trades),
single_row_ids AS (SELECT id FROM distinct_trades GROUP BY id HAVING count(*) = 1),
clean_trades AS (SELECT d.* FROM distinct_trades d JOIN single_row_ids s ON s.id = d.id)
SELECT o.name AS country, d.name AS partner,
       CAST(coalesce(sum(t.amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM clean_trades t
JOIN countries o ON o.id = t.origin_id
JOIN countries d ON d.id = t.destination_id
GROUP BY o.name, d.name
