SELECT rating_text, expected_text, count(*) AS rows FROM (
  SELECT rating_text,
    CASE WHEN num = 0 THEN 'Not rated' WHEN num BETWEEN 1.9 AND 2.4 THEN 'Poor'
         WHEN num BETWEEN 2.5 AND 3.4 THEN 'Average' WHEN num BETWEEN 3.5 AND 3.9 THEN 'Good'
         WHEN num BETWEEN 4.0 AND 4.4 THEN 'Very Good' WHEN num BETWEEN 4.5 AND 5 THEN 'Excellent' END AS expected_text
  FROM {{part_listing_classes}} WHERE num IS NOT NULL AND rating_text IS NOT NULL
) WHERE expected_text IS NULL OR rating_text <> expected_text
GROUP BY rating_text, expected_text
