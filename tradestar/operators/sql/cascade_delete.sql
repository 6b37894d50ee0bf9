WITH gone_countries AS (SELECT id FROM countries WHERE bloc_id = 7)
SELECT 'blocs' AS table_name, id, count(*) AS removed_rows FROM blocs WHERE id = 7 GROUP BY id
UNION ALL
SELECT 'countries', id, count(*) FROM countries WHERE bloc_id = 7 GROUP BY id
UNION ALL
SELECT 'trades', id, count(*) FROM trades
WHERE origin_id IN (SELECT id FROM gone_countries)
   OR destination_id IN (SELECT id FROM gone_countries)
GROUP BY id
