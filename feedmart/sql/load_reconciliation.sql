WITH c AS (SELECT * FROM {{part_listing_classes}}),
dim AS (SELECT country_code, count(*) AS n FROM country_codes WHERE country_code IS NOT NULL GROUP BY country_code),
steps AS (
  SELECT filedate, count(*) AS raw_rows,
    count(*) FILTER (WHERE NOT cuisines_has_text) AS blank_cuisines,
    count(*) FILTER (WHERE cuisines_has_text AND dim.n IS NULL) AS unmatched_country,
    coalesce(sum(dim.n) FILTER (WHERE cuisines_has_text), 0) AS joined_rows
  FROM c LEFT JOIN dim ON c.country_code = dim.country_code GROUP BY filedate
),
s AS (SELECT p_filedate, count(*) AS summary_rows FROM {{part_summary_spec}} GROUP BY p_filedate)
SELECT filedate, raw_rows, blank_cuisines, unmatched_country, CAST(joined_rows AS BIGINT) AS joined_rows,
  coalesce(summary_rows, 0) AS summary_rows
FROM steps LEFT JOIN s ON steps.filedate = s.p_filedate
