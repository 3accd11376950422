SELECT country_code, country FROM country_codes
