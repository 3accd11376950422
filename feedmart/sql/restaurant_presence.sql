SELECT restaurant_id, min(filedate) AS first_filedate, max(filedate) AS last_filedate,
  count(DISTINCT filedate) AS dates_listed, count(*) AS rows, min(loaded_at) AS first_loaded_at
FROM listing_rows WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
