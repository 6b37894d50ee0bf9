SELECT quote_date, from_code, to_code, rate FROM quotes
