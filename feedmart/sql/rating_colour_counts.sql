SELECT p_filedate, p_country_name, m_rating_colour, count(*) AS rows
FROM {{part_summary_spec}} GROUP BY p_filedate, p_country_name, m_rating_colour
