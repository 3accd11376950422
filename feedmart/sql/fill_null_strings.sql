SELECT restaurant_id, coalesce(restaurant_name, 'NA') AS restaurant_name, country_code, coalesce(city, 'NA') AS city,
  coalesce(address, 'NA') AS address, coalesce(locality, 'NA') AS locality,
  coalesce(locality_verbose, 'NA') AS locality_verbose, coalesce(longitude, 'NA') AS longitude,
  coalesce(latitude, 'NA') AS latitude, coalesce(cuisines, 'NA') AS cuisines, average_cost_for_two,
  coalesce(currency, 'NA') AS currency, has_table_booking, has_online_delivery, is_delivering_now,
  switch_to_order_menu, price_range, coalesce(aggregate_rating, 'NA') AS aggregate_rating,
  coalesce(rating_text, 'NA') AS rating_text, coalesce(votes, 'NA') AS votes, filedate, source_file, loaded_at
FROM listing_rows
