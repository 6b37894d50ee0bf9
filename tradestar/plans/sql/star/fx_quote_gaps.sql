SELECT s.from_code, s.to_code, CAST(d.day AS DATE) AS missing_date
FROM (SELECT from_code, to_code, min(quote_date) AS lo, max(quote_date) AS hi
      FROM quotes GROUP BY from_code, to_code) s,
     LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 DAY)) AS day) d
WHERE dayofweek(d.day) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM quotes q WHERE q.from_code = s.from_code
                  AND q.to_code = s.to_code AND q.quote_date = CAST(d.day AS DATE))
