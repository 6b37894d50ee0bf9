, facts AS (
    SELECT f.*, o.country, d.country AS partner, o.bloc, p.product, t.transport, r.from_code || '|' || r.to_code AS pair, r.rate, dd.full_date, dd.year
    FROM fact_trade f
    JOIN dim_country o ON o.country_sk = f.origin_sk
    JOIN dim_country d ON d.country_sk = f.destination_sk
    JOIN dim_product p ON p.product_sk = f.product_sk
    JOIN dim_transport t ON t.transport_sk = f.transport_sk
    JOIN dim_exchange_rate r ON r.rate_sk = f.rate_sk
    JOIN dim_date dd ON dd.date_sk = f.date_sk
),
two_way AS (SELECT * FROM facts WHERE trade_type IN ('IMPORT', 'EXPORT')),
points AS (
    SELECT 'exports_by_country' AS tab, '' AS choice, '' AS series, country AS x, sum(amount) AS y, -sum(amount) AS size
    FROM facts WHERE trade_type = 'EXPORT' GROUP BY country
    UNION ALL
    SELECT 'product_import_vs_export', '', side, product, sum(CASE WHEN trade_type = side THEN quantity ELSE 0 END), 0
    FROM two_way, (VALUES ('IMPORT'), ('EXPORT')) AS sides (side) GROUP BY side, product
    UNION ALL
    SELECT 'yearly_series', '', upper(left(trade_type, 1)) || lower(substr(trade_type, 2)) || 'ação', CAST(year AS VARCHAR), sum(amount), 0
    FROM facts GROUP BY trade_type, year
    UNION ALL
    SELECT 'bloc_trade_over_time', trade_type, bloc, CAST(full_date AS VARCHAR), sum(amount), 0 FROM two_way GROUP BY trade_type, bloc, full_date
    UNION ALL
    SELECT 'trading_partners', country, trade_type, partner, sum(amount), -sum(amount) FROM two_way GROUP BY country, trade_type, partner
    UNION ALL
    SELECT DISTINCT 'fx_rates_with_daily_trade', pair, trade_type, CAST(full_date AS VARCHAR), rate, 0 FROM two_way
    UNION ALL
    SELECT 'transport_share', '', '', transport, (20000 * count(*) + (SELECT count(*) FROM facts)) // (2 * (SELECT count(*) FROM facts)) / 100, -count(*)
    FROM facts GROUP BY transport
)
SELECT tab, choice, series, CAST(row_number() OVER (PARTITION BY tab, choice, series ORDER BY size, x, y) AS INTEGER) AS position,
       x, CAST(y AS DECIMAL(27, 4)) AS y
FROM points
