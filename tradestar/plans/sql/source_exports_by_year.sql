WITH distinct_trades AS (SELECT DISTINCT * FROM trades),
single_row_ids AS (SELECT id FROM distinct_trades GROUP BY id HAVING count(*) = 1),
clean_trades AS (SELECT d.* FROM distinct_trades d JOIN single_row_ids s ON s.id = d.id)
SELECT CAST(year(r.rate_date) AS INTEGER) AS year,
       CAST(coalesce(sum(t.amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM clean_trades t
JOIN trade_types tt ON tt.id = t.type_id
JOIN exchange_rates r ON r.id = t.rate_id
WHERE tt.name = 'EXPORT'
GROUP BY 1
