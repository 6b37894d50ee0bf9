-- The trade star schema in plain SQL, as common table expressions.  Star queries are
-- written against these names (dim_product, dim_transport, dim_country,
-- dim_exchange_rate, dim_date, fact_trade).
quote_values AS (
    SELECT quote_date, from_code, fetched_at, e.key AS to_code,
           TRY_CAST(CAST(e.value AS VARCHAR) AS DECIMAL(18, 8)) AS rate
    FROM (SELECT quote_date, from_code, fetched_at,
                 unnest(map_entries(json_transform(json_extract(body, '$.rates'),
                                                   '"MAP(VARCHAR, JSON)"'))) AS e
          FROM fx_responses
          WHERE json_valid(body) AND json_type(json_extract(body, '$.rates')) = 'OBJECT')
    WHERE json_type(e.value) IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND CAST(e.value AS DOUBLE) <> 0
),
quotes AS (
    SELECT quote_date, from_code, to_code, rate
    FROM quote_values
    WHERE rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY quote_date, from_code, to_code
                               ORDER BY fetched_at DESC, rate DESC) = 1
),
coded_rates AS (
    SELECT r.id, r.rate_date, r.rate AS stored_rate,
           upper(f.name) AS from_name, upper(f.code) AS from_code,
           upper(t.name) AS to_name, upper(t.code) AS to_code
    FROM exchange_rates r
    JOIN currencies f ON f.id = r.from_currency_id
    JOIN currencies t ON t.id = r.to_currency_id
),
repaired_rates AS (
    SELECT c.*, cf.currency_code AS cur_from, ct.currency_code AS cur_to
    FROM coded_rates c
    LEFT JOIN country_currency cf ON cf.iso_code = c.from_code
    LEFT JOIN country_currency ct ON ct.iso_code = c.to_code
),
tier_candidates AS (
    SELECT id, rate_date, 1 AS tier, from_code AS f, to_code AS t FROM repaired_rates
    UNION ALL SELECT id, rate_date, 2, cur_from, to_code FROM repaired_rates
    UNION ALL SELECT id, rate_date, 3, from_code, cur_to FROM repaired_rates
    UNION ALL SELECT id, rate_date, 4, cur_from, cur_to FROM repaired_rates
),
tier_hits AS (
    SELECT c.id, c.tier, c.f, c.t, q.rate, q.quote_date
    FROM tier_candidates c
    ASOF JOIN quotes q
      ON q.from_code = c.f AND q.to_code = c.t AND q.quote_date <= c.rate_date
    WHERE q.quote_date >= c.rate_date - INTERVAL 7 DAY AND c.f <> '' AND c.t <> ''
),
first_hit AS (
    SELECT * FROM tier_hits QUALIFY row_number() OVER (PARTITION BY id ORDER BY tier) = 1
),
resolved_rates AS (
    SELECT r.id, r.rate_date, r.from_name, r.to_name, r.stored_rate,
           r.from_code AS stored_from_code, r.to_code AS stored_to_code,
           CASE WHEN h.id IS NULL THEN r.cur_from ELSE h.f END AS from_code,
           CASE WHEN h.id IS NULL THEN r.cur_to ELSE h.t END AS to_code,
           h.rate, h.tier
    FROM repaired_rates r LEFT JOIN first_hit h ON h.id = r.id
),
rate_rows AS (
    SELECT id AS rate_id, rate_date, from_name, to_name,
           CASE WHEN tier IS NULL THEN stored_from_code ELSE from_code END AS from_code,
           CASE WHEN tier IS NULL THEN stored_to_code ELSE to_code END AS to_code,
           round(CASE WHEN tier IS NULL THEN stored_rate ELSE rate END, 4) AS rate
    FROM resolved_rates
),
dim_exchange_rate AS (
    SELECT row_number() OVER (ORDER BY rate_id) AS rate_sk, rate_id, rate_date,
           from_name, from_code, to_name, to_code, CAST(rate AS DECIMAL(10, 4)) AS rate
    FROM rate_rows WHERE abs(rate) < 1000000
),
dim_date AS (
    SELECT row_number() OVER (ORDER BY full_date) AS date_sk, full_date,
           CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
           CAST(day(full_date) AS INTEGER) AS day
    FROM (SELECT DISTINCT rate_date AS full_date FROM dim_exchange_rate)
),
dim_product AS (
    SELECT row_number() OVER (ORDER BY p.id) AS product_sk, p.id AS product_id,
           upper(p.name) AS product, upper(p.tariff_code) AS tariff_code,
           upper(c.name) AS category
    FROM products p JOIN categories c ON c.id = p.category_id
),
dim_transport AS (
    SELECT row_number() OVER (ORDER BY id) AS transport_sk, id AS transport_id,
           upper(name) AS transport
    FROM transports
),
dim_country AS (
    SELECT row_number() OVER (ORDER BY c.id) AS country_sk, c.id AS country_id,
           upper(c.name) AS country, upper(c.iso_code) AS iso_code, upper(b.name) AS bloc
    FROM countries c JOIN blocs b ON b.id = c.bloc_id
),
distinct_trades AS (SELECT DISTINCT * FROM trades),
single_row_ids AS (SELECT id FROM distinct_trades GROUP BY id HAVING count(*) = 1),
clean_trades AS (SELECT d.* FROM distinct_trades d JOIN single_row_ids s ON s.id = d.id),
fact_candidates AS (
    SELECT t.*, upper(tt.name) AS trade_type
    FROM clean_trades t JOIN trade_types tt ON tt.id = t.type_id
    WHERE t.origin_id IS NOT NULL AND t.destination_id IS NOT NULL
      AND t.product_id IS NOT NULL AND t.amount IS NOT NULL AND t.quantity IS NOT NULL
      AND t.transport_id IS NOT NULL AND t.rate_id IS NOT NULL
      AND abs(t.amount) < 10000000000000
      AND t.rate_id IN (SELECT id FROM exchange_rates)
),
numbered_candidates AS (
    SELECT row_number() OVER (ORDER BY id) AS trade_sk, * FROM fact_candidates
),
fact_trade AS (
    SELECT n.trade_sk, n.id AS trade_id, tr.transport_sk, o.country_sk AS origin_sk,
           d.country_sk AS destination_sk, p.product_sk, dd.date_sk, r.rate_sk,
           CAST(n.amount AS DECIMAL(15, 2)) AS amount, n.quantity, n.trade_type
    FROM numbered_candidates n
    JOIN dim_product p ON p.product_id = n.product_id
    JOIN dim_transport tr ON tr.transport_id = n.transport_id
    JOIN dim_country o ON o.country_id = n.origin_id
    JOIN dim_country d ON d.country_id = n.destination_id
    JOIN dim_exchange_rate r ON r.rate_id = n.rate_id
    JOIN dim_date dd ON dd.full_date = r.rate_date
)
