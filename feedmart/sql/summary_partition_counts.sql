SELECT p_filedate, p_country_name, count(*) AS rows, count(DISTINCT restaurant_id) AS restaurants,
  count(*) FILTER (WHERE m_cuisines = 'Indian') AS indian_rows
FROM {{part_summary_spec}} GROUP BY p_filedate, p_country_name
