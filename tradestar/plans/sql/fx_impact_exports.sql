WITH distinct_trades AS (SELECT DISTINCT * FROM trades),
single_row_ids AS (SELECT id FROM distinct_trades GROUP BY id HAVING count(*) = 1),
clean_trades AS (SELECT d.* FROM distinct_trades d JOIN single_row_ids s ON s.id = d.id),
rate_changes AS (
    SELECT id, from_currency_id, to_currency_id, rate_date, rate,
           coalesce(lag(rate) OVER (PARTITION BY from_currency_id, to_currency_id
                                    ORDER BY rate_date, id), rate) AS previous_rate
    FROM exchange_rates
)
SELECT t.id AS trade_id, o.name AS origin, d.name AS destination, p.name AS product,
       tt.name AS trade_type, fc.name AS from_name, tc.name AS to_name, r.rate_date,
       CAST(r.rate AS DECIMAL(14, 4)) AS rate, CAST(r.previous_rate AS DECIMAL(14, 4)) AS previous_rate,
       CAST(r.rate - r.previous_rate AS DECIMAL(15, 4)) AS rate_change,
       t.amount, t.quantity,
       CAST((r.rate - r.previous_rate) * t.quantity AS DECIMAL(26, 4)) AS impact
FROM clean_trades t
JOIN trade_types tt ON tt.id = t.type_id
JOIN rate_changes r ON r.id = t.rate_id
JOIN countries o ON o.id = t.origin_id
JOIN countries d ON d.id = t.destination_id
JOIN products p ON p.id = t.product_id
JOIN currencies fc ON fc.id = r.from_currency_id
JOIN currencies tc ON tc.id = r.to_currency_id
WHERE tt.name = 'EXPORT'
