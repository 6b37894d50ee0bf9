WITH distinct_trades AS (SELECT DISTINCT * FROM trades)
SELECT * FROM distinct_trades
WHERE id IN (SELECT id FROM distinct_trades GROUP BY id HAVING count(*) = 1)
