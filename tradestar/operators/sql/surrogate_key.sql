SELECT id, row_number() OVER (ORDER BY id) AS id_sk FROM (SELECT DISTINCT id FROM trades)
