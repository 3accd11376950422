SELECT restaurant_id, restaurant_name, country_code, price_range, has_online_delivery,
  CASE WHEN coalesce(regexp_matches(city, '[^ \t\n\r\v\f]'), false) THEN city ELSE 'NA' END AS city,
  CASE WHEN regexp_full_match(trim(aggregate_rating), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN nullif(TRY_CAST(trim(aggregate_rating) AS DOUBLE), 0) END AS rating,
  CASE WHEN regexp_full_match(votes, '[+-]?[0-9]+') THEN TRY_CAST(votes AS BIGINT) END AS votes,
  coalesce(list_distinct(list_filter(list_transform(string_split(cuisines, ','), lambda c: trim(c, E' \t')), lambda c: c <> '')), []) AS cuisine_list
FROM {{restaurant_latest_snapshot}}
