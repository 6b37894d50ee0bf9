WITH dim_country AS (
    SELECT row_number() OVER (ORDER BY c.id) AS country_sk, c.id AS country_id
    FROM countries c JOIN blocs b ON b.id = c.bloc_id
)
SELECT t.id, t.type_id, d.country_sk AS origin_sk, t.destination_id, t.product_id, t.amount,
       t.quantity, t.transport_id, t.rate_id
FROM (SELECT DISTINCT * FROM trades) t JOIN dim_country d ON d.country_id = t.origin_id
