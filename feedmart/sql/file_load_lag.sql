SELECT source_file, filedate, count(*) AS rows, min(loaded_at) AS first_loaded_at,
  CAST(floor((epoch(min(loaded_at)) - epoch(CAST(strptime(CAST(filedate AS VARCHAR), '%Y%m%d') AS TIMESTAMP))) / 86400) AS INTEGER) AS lag_days
FROM listing_rows GROUP BY source_file, filedate
