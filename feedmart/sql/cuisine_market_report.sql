WITH m AS (SELECT *, CAST(has_online_delivery = 1 AS INTEGER) AS online FROM {{part_market}}),
each AS (SELECT m.*, unnest(cuisine_list) AS cuisine FROM m UNION ALL SELECT m.*, NULL FROM m)
SELECT country_code, CASE WHEN grouping(city) = 0 THEN city END AS city, cuisine, count(*) AS restaurants,
  avg(rating) AS mean_rating, avg(price_range) AS mean_price_range, avg(online) AS online_share
FROM each GROUP BY GROUPING SETS ((country_code, city, cuisine), (country_code, cuisine))
