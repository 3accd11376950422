SELECT restaurant_id, restaurant_name, country_code, city, address, locality, locality_verbose,
  longitude, latitude, cuisines, average_cost_for_two, currency, has_table_booking, has_online_delivery,
  is_delivering_now, switch_to_order_menu, price_range, aggregate_rating, rating_text, votes, filedate,
  first(source_file ORDER BY loaded_at, source_file) AS source_file, min(loaded_at) AS loaded_at
FROM listing_rows
GROUP BY ALL
