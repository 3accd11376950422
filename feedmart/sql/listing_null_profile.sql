SELECT filedate, e.column_name AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE e.v IS NULL) AS nulls,
  count(*) FILTER (WHERE e.text AND e.v IS NOT NULL AND regexp_full_match(e.v, '[ \t\n\r]*')) AS blanks
FROM (SELECT filedate, unnest([
    {'column_name': 'restaurant_id', 'v': CAST(restaurant_id AS VARCHAR), 'text': false},
    {'column_name': 'restaurant_name', 'v': CAST(restaurant_name AS VARCHAR), 'text': true},
    {'column_name': 'country_code', 'v': CAST(country_code AS VARCHAR), 'text': false},
    {'column_name': 'city', 'v': CAST(city AS VARCHAR), 'text': true},
    {'column_name': 'address', 'v': CAST(address AS VARCHAR), 'text': true},
    {'column_name': 'locality', 'v': CAST(locality AS VARCHAR), 'text': true},
    {'column_name': 'locality_verbose', 'v': CAST(locality_verbose AS VARCHAR), 'text': true},
    {'column_name': 'longitude', 'v': CAST(longitude AS VARCHAR), 'text': true},
    {'column_name': 'latitude', 'v': CAST(latitude AS VARCHAR), 'text': true},
    {'column_name': 'cuisines', 'v': CAST(cuisines AS VARCHAR), 'text': true},
    {'column_name': 'average_cost_for_two', 'v': CAST(average_cost_for_two AS VARCHAR), 'text': false},
    {'column_name': 'currency', 'v': CAST(currency AS VARCHAR), 'text': true},
    {'column_name': 'has_table_booking', 'v': CAST(has_table_booking AS VARCHAR), 'text': false},
    {'column_name': 'has_online_delivery', 'v': CAST(has_online_delivery AS VARCHAR), 'text': false},
    {'column_name': 'is_delivering_now', 'v': CAST(is_delivering_now AS VARCHAR), 'text': false},
    {'column_name': 'switch_to_order_menu', 'v': CAST(switch_to_order_menu AS VARCHAR), 'text': false},
    {'column_name': 'price_range', 'v': CAST(price_range AS VARCHAR), 'text': false},
    {'column_name': 'aggregate_rating', 'v': CAST(aggregate_rating AS VARCHAR), 'text': true},
    {'column_name': 'rating_text', 'v': CAST(rating_text AS VARCHAR), 'text': true},
    {'column_name': 'votes', 'v': CAST(votes AS VARCHAR), 'text': true}
  ]) AS e FROM listing_rows)
GROUP BY filedate, e.column_name
