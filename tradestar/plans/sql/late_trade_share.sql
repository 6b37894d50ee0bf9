WITH clean AS (
    SELECT id, any_value(rate_id) AS rate_id FROM (SELECT DISTINCT * FROM trades) GROUP BY id HAVING count(*) = 1
),
dated AS (
    SELECT c.id, r.rate_date, max(r.rate_date) OVER (ORDER BY c.id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - r.rate_date AS delay
    FROM clean c JOIN exchange_rates r ON r.id = c.rate_id
)
SELECT CAST(year(rate_date) AS INTEGER) AS year, count(*) AS trade_count, count(*) FILTER (delay > 0) AS late_count,
       CAST((20000 * count(*) FILTER (delay > 0) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(5, 2)) AS pct,
       CAST((200 * sum(delay) FILTER (delay > 0) + count(*) FILTER (delay > 0)) // (2 * nullif(count(*) FILTER (delay > 0), 0)) / 100 AS DECIMAL(10, 2)) AS avg_days_late,
       CAST(max(delay) FILTER (delay > 0) AS INTEGER) AS max_days_late
FROM dated
GROUP BY year(rate_date)
