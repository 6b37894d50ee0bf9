WITH dim_country AS (
    SELECT row_number() OVER (ORDER BY c.id) AS country_sk, c.id AS country_id,
           upper(c.name) AS country, upper(c.iso_code) AS iso_code, upper(b.name) AS bloc
    FROM countries c JOIN blocs b ON b.id = c.bloc_id
)
SELECT * FROM dim_country UNION ALL SELECT * FROM dim_country
