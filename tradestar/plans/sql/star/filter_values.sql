SELECT DISTINCT 'country' AS field, c.country AS value,
       list_aggr([regexp_extract(w, '^\PL*')
                  || upper(substr(w, length(regexp_extract(w, '^\PL*')) + 1, 1))
                  || lower(substr(w, length(regexp_extract(w, '^\PL*')) + 2))
                  FOR w IN string_split(c.country, ' ')], 'string_agg', ' ') AS label
FROM fact_trade f JOIN dim_country c ON c.country_sk = f.origin_sk
WHERE c.country IS NOT NULL
UNION ALL
SELECT DISTINCT 'from_code', r.from_code, r.from_code
FROM fact_trade f JOIN dim_exchange_rate r ON r.rate_sk = f.rate_sk
WHERE r.from_code IS NOT NULL
UNION ALL
SELECT DISTINCT 'to_code', r.to_code, r.to_code
FROM fact_trade f JOIN dim_exchange_rate r ON r.rate_sk = f.rate_sk
WHERE r.to_code IS NOT NULL
