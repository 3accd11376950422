SELECT restaurant_id, restaurant_name, s.country_code, city, address, locality, locality_verbose, longitude,
  latitude, cuisines, average_cost_for_two, currency, has_table_booking, has_online_delivery, is_delivering_now,
  switch_to_order_menu, price_range, aggregate_rating, rating_text, votes, m_rating_colour, m_cuisines,
  TIMESTAMPTZ '2019-07-09 01:00:00+00' AS create_datetime, 'etl_user' AS user_id,
  filedate AS p_filedate, d.country AS p_country_name
FROM {{part_listing_classes}} s JOIN country_codes d ON s.country_code = d.country_code
