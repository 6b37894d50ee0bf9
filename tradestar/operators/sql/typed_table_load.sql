SELECT id, type_id, origin_id, destination_id, product_id,
       CAST(amount AS DECIMAL(15, 2)) AS amount, quantity, transport_id, rate_id
FROM trades
WHERE type_id IS NOT NULL AND origin_id IS NOT NULL AND destination_id IS NOT NULL
  AND product_id IS NOT NULL AND amount IS NOT NULL AND quantity IS NOT NULL
  AND transport_id IS NOT NULL AND rate_id IS NOT NULL AND abs(amount) < 10000000000000
