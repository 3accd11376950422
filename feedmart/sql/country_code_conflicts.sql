SELECT country_code, count(*) AS dim_rows,
  list_sort(coalesce(list(DISTINCT country) FILTER (WHERE country IS NOT NULL), [])) AS names
FROM country_codes GROUP BY country_code
HAVING country_code IS NULL OR count(*) > 1
