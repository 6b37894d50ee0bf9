WITH distinct_trades AS (SELECT DISTINCT * FROM trades),
single_row_ids AS (SELECT id FROM distinct_trades GROUP BY id HAVING count(*) = 1),
clean_trades AS (SELECT d.* FROM distinct_trades d JOIN single_row_ids s ON s.id = d.id)
SELECT b.name AS bloc, CAST(coalesce(sum(t.amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM clean_trades t
JOIN countries c ON c.id = t.origin_id
JOIN blocs b ON b.id = c.bloc_id
WHERE t.rate_id IN (SELECT id FROM exchange_rates)
GROUP BY b.name
