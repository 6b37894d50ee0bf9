SELECT c.id, c.rate_date, c.from_code, c.to_code,
       CASE WHEN q.quote_date >= c.rate_date - INTERVAL 7 DAY THEN q.quote_date END AS quote_date,
       CASE WHEN q.quote_date >= c.rate_date - INTERVAL 7 DAY THEN q.rate END AS quote
FROM coded_rates c
ASOF LEFT JOIN quotes q
  ON q.from_code = c.from_code AND q.to_code = c.to_code AND q.quote_date <= c.rate_date
