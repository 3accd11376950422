SELECT country_code, city, cuisine, CAST(place AS INTEGER) AS place, restaurant_id, restaurant_name, rating, votes
FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, city, cuisine
    ORDER BY rating DESC, votes DESC NULLS LAST, restaurant_id) AS place
  FROM (SELECT m.*, unnest(cuisine_list) AS cuisine FROM {{part_market}} m WHERE rating IS NOT NULL)
) WHERE place <= 10
