WITH c AS (
  SELECT p_filedate, p_country_name, count(*) AS rows, count(DISTINCT restaurant_id) AS restaurants,
    (count(*) FILTER (WHERE m_cuisines = 'Indian')) / count(*) AS indian_share
  FROM {{part_summary_spec}} GROUP BY p_filedate, p_country_name
)
SELECT p_country_name, p_filedate, rows, restaurants, indian_share,
  lag(p_filedate) OVER w AS prev_filedate,
  rows - lag(rows) OVER w AS rows_change,
  restaurants - lag(restaurants) OVER w AS restaurants_change,
  indian_share - lag(indian_share) OVER w AS indian_share_change
FROM c WINDOW w AS (PARTITION BY p_country_name ORDER BY p_filedate)
