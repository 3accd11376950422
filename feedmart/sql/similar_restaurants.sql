-- All pairs of restaurants in a city that share a cuisine.
WITH market AS (
  SELECT restaurant_id, restaurant_name, country_code, city,
    CASE WHEN regexp_full_match(trim(aggregate_rating), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(aggregate_rating) AS DOUBLE) END AS rating,
    list_distinct(list_filter(list_transform(string_split(cuisines, ','), lambda c: trim(c, E' \t')), lambda c: c <> '')) AS menu
  FROM {{restaurant_latest_snapshot}}
  WHERE country_code IS NOT NULL AND regexp_matches(city, '[^ \t\n\r\v\f]')
), pairs AS (
  SELECT a.restaurant_id, b.restaurant_id AS similar_id, b.restaurant_name AS similar_name, b.rating,
    len(list_intersect(a.menu, b.menu)) AS common, len(a.menu) + len(b.menu) AS both_menus
  FROM market a JOIN market b ON a.country_code = b.country_code AND a.city = b.city AND a.restaurant_id <> b.restaurant_id
)
SELECT restaurant_id, CAST(place AS INTEGER) AS place, similar_id, similar_name, similarity, rating
FROM (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY similarity DESC, rating DESC NULLS LAST, similar_id) AS place
  FROM (SELECT *, common / (both_menus - common) AS similarity FROM pairs WHERE common > 0)
) WHERE place <= 10
