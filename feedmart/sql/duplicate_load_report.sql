SELECT filedate, count(*) AS rows,
  count(DISTINCT (restaurant_id, restaurant_name, country_code, city, address, locality, locality_verbose,
    longitude, latitude, cuisines, average_cost_for_two, currency, has_table_booking, has_online_delivery,
    is_delivering_now, switch_to_order_menu, price_range, aggregate_rating, rating_text, votes)) AS distinct_rows,
  count(*) FILTER (WHERE suffix(source_file, '-resent.csv')) AS resent_rows,
  count(DISTINCT source_file) AS source_files
FROM listing_rows GROUP BY filedate
