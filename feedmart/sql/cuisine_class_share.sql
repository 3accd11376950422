SELECT p_country_name, count(*) AS rows, count(*) FILTER (WHERE m_cuisines = 'Indian') AS indian_rows,
  (count(*) FILTER (WHERE m_cuisines = 'Indian')) / count(*) AS indian_share
FROM {{part_summary_spec}} GROUP BY p_country_name
