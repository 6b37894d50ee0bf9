SELECT c.id, upper(c.code) AS code,
       CASE WHEN upper(c.code) IN (SELECT from_code FROM quotes UNION SELECT to_code FROM quotes)
            THEN upper(c.code) ELSE cc.currency_code END AS repaired_code,
       CASE WHEN upper(c.code) IN (SELECT from_code FROM quotes UNION SELECT to_code FROM quotes)
            THEN 'currency' WHEN cc.currency_code IS NOT NULL THEN 'country'
            ELSE 'unknown' END AS kind
FROM currencies c LEFT JOIN country_currency cc ON cc.iso_code = upper(c.code)
