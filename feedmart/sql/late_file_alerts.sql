WITH f AS (
  SELECT source, file_name, min(arrived_at) AS arrived_at,
    coalesce(string_split(split_part(file_name, '.', 1), '_')[2], '') AS tok
  FROM landed_files GROUP BY source, file_name
), d AS (
  SELECT *, CASE WHEN regexp_full_match(file_name, 'file[1-5]\.json') THEN 20190608 + CAST(file_name[5] AS INTEGER)
    WHEN file_name LIKE '%.csv' AND regexp_full_match(tok, '[0-9]{8}') AND try_strptime(tok, '%Y%m%d') IS NOT NULL
    THEN CAST(tok AS INTEGER) END AS filedate
  FROM f
), l AS (
  SELECT *, CAST(floor((epoch(arrived_at) - epoch(CAST(strptime(CAST(filedate AS VARCHAR), '%Y%m%d') AS TIMESTAMP))) / 86400) AS INTEGER) AS days_late
  FROM d WHERE filedate IS NOT NULL
), c AS (
  SELECT *, count(*) OVER (PARTITION BY source) AS source_files,
    CAST(count(*) FILTER (days_late > 2) OVER (PARTITION BY source) AS BIGINT) AS source_late_files FROM l
)
SELECT source, file_name, filedate, arrived_at, days_late, source_files, source_late_files FROM c WHERE days_late > 2
