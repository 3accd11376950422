SELECT restaurant_id, CASE WHEN coalesce(regexp_matches(restaurant_name, '[^ \t\n\r\v\f]'), false) THEN restaurant_name ELSE 'NA' END AS restaurant_name, country_code, CASE WHEN coalesce(regexp_matches(city, '[^ \t\n\r\v\f]'), false) THEN city ELSE 'NA' END AS city, CASE WHEN coalesce(regexp_matches(address, '[^ \t\n\r\v\f]'), false) THEN address ELSE 'NA' END AS address,
  CASE WHEN coalesce(regexp_matches(locality, '[^ \t\n\r\v\f]'), false) THEN locality ELSE 'NA' END AS locality, CASE WHEN coalesce(regexp_matches(locality_verbose, '[^ \t\n\r\v\f]'), false) THEN locality_verbose ELSE 'NA' END AS locality_verbose, CASE WHEN coalesce(regexp_matches(longitude, '[^ \t\n\r\v\f]'), false) THEN longitude ELSE 'NA' END AS longitude,
  CASE WHEN coalesce(regexp_matches(latitude, '[^ \t\n\r\v\f]'), false) THEN latitude ELSE 'NA' END AS latitude, CASE WHEN coalesce(regexp_matches(cuisines, '[^ \t\n\r\v\f]'), false) THEN cuisines ELSE 'NA' END AS cuisines, average_cost_for_two, CASE WHEN coalesce(regexp_matches(currency, '[^ \t\n\r\v\f]'), false) THEN currency ELSE 'NA' END AS currency,
  has_table_booking, has_online_delivery, is_delivering_now, switch_to_order_menu, price_range,
  CASE WHEN coalesce(regexp_matches(aggregate_rating, '[^ \t\n\r\v\f]'), false) THEN aggregate_rating ELSE 'NA' END AS aggregate_rating, CASE WHEN coalesce(regexp_matches(rating_text, '[^ \t\n\r\v\f]'), false) THEN rating_text ELSE 'NA' END AS rating_text, CASE WHEN coalesce(regexp_matches(votes, '[^ \t\n\r\v\f]'), false) THEN votes ELSE 'NA' END AS votes,
  filedate, source_file, loaded_at
FROM listing_rows
