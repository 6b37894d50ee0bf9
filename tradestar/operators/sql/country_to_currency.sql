SELECT c.id, c.iso_code, cc.currency_code
FROM countries c LEFT JOIN country_currency cc ON cc.iso_code = upper(c.iso_code)
