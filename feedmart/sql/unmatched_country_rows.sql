SELECT country_code, filedate, count(*) AS rows, count(DISTINCT restaurant_id) AS restaurants
FROM listing_rows l
WHERE l.country_code IS NULL
   OR l.country_code NOT IN (SELECT country_code FROM country_codes WHERE country_code IS NOT NULL)
GROUP BY country_code, filedate
