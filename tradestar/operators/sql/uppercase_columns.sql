SELECT id, upper(name) AS name, upper(iso_code) AS iso_code, bloc_id FROM countries
