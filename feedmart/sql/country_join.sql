SELECT l.*, d.country FROM listing_rows l JOIN country_codes d ON l.country_code = d.country_code
