SELECT s.* FROM {{part_summary_spec}} s
WHERE s.p_filedate = 20190620
  AND s.country_code IN (SELECT country_code FROM country_codes WHERE country = 'India')
  AND s.p_country_name = 'India'
