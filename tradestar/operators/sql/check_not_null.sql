SELECT id, column_name, count(*) AS null_rows
FROM (UNPIVOT (SELECT id,
                      type_id IS NULL AS type_id, origin_id IS NULL AS origin_id,
                      destination_id IS NULL AS destination_id, product_id IS NULL AS product_id,
                      amount IS NULL AS amount, quantity IS NULL AS quantity,
                      transport_id IS NULL AS transport_id, rate_id IS NULL AS rate_id
               FROM trades)
      ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE is_null)
WHERE is_null
GROUP BY id, column_name
