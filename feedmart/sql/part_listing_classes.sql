-- Listing rows with the numeric rating, the colour band and the cuisine class.
SELECT l.*,
  CASE
    WHEN num BETWEEN 1.9 AND 2.4 AND rating_text = 'Poor' THEN 'Red'
    WHEN num BETWEEN 2.5 AND 3.4 AND rating_text = 'Average' THEN 'Amber'
    WHEN num BETWEEN 3.5 AND 3.9 AND rating_text = 'Good' THEN 'Light Green'
    WHEN num BETWEEN 4.0 AND 4.4 AND rating_text = 'Very Good' THEN 'Green'
    WHEN num BETWEEN 4.5 AND 5 AND rating_text = 'Excellent' THEN 'Gold'
    WHEN num = 0 AND rating_text = 'Not rated' THEN 'NA'
  END AS m_rating_colour,
  CASE WHEN contains(cuisines, 'Indian') OR contains(cuisines, 'Andhra') OR contains(cuisines, 'Hyderabadi')
         OR contains(cuisines, 'Goan') OR contains(cuisines, 'Bengali') OR contains(cuisines, 'Bihari')
         OR contains(cuisines, 'Chettinad') OR contains(cuisines, 'Gujarati') OR contains(cuisines, 'Rajasthani')
         OR contains(cuisines, 'Kerala') OR contains(cuisines, 'Maharashtrian') OR contains(cuisines, 'Mangalorean')
         OR contains(cuisines, 'Mithai') OR contains(cuisines, 'Mughlai')
       THEN 'Indian' ELSE 'World Cuisines' END AS m_cuisines,
  coalesce(regexp_matches(cuisines, '[^ \t\n\r\v\f]'), false) AS cuisines_has_text
FROM (
  SELECT *, CASE WHEN regexp_full_match(trim(aggregate_rating), '[+-]?[0-9]+(\.[0-9]+)?')
                 THEN TRY_CAST(trim(aggregate_rating) AS DECIMAL(38,10)) END AS num
  FROM listing_rows
) l
