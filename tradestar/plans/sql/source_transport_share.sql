WITH distinct_trades AS (SELECT DISTINCT * FROM trades),
single_row_ids AS (SELECT id FROM distinct_trades GROUP BY id HAVING count(*) = 1),
clean_trades AS (SELECT d.* FROM distinct_trades d JOIN single_row_ids s ON s.id = d.id)
SELECT transport, trade_count,
       CAST(CAST((20000 * trade_count + total) // (2 * total) AS DECIMAL(18, 0)) * 0.01
            AS DECIMAL(5, 2)) AS pct
FROM (SELECT m.name AS transport, count(*) AS trade_count, sum(count(*)) OVER () AS total
      FROM clean_trades t JOIN transports m ON m.id = t.transport_id
      GROUP BY m.name)
