SELECT id, from_currency_id, to_currency_id, rate_date, rate, previous_rate,
       CAST(rate - previous_rate AS DECIMAL(15, 4)) AS rate_change
FROM (SELECT id, from_currency_id, to_currency_id, rate_date, rate,
             CAST(coalesce(lag(rate) OVER (PARTITION BY from_currency_id, to_currency_id
                                           ORDER BY rate_date, id), rate) AS DECIMAL(14, 4))
                 AS previous_rate
      FROM exchange_rates)
