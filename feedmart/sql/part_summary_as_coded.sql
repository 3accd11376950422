-- The historical summary under the as-coded rules: no cuisine filter, only NULLs filled.
SELECT DISTINCT
  restaurant_id, coalesce(restaurant_name, 'NA') AS restaurant_name, s.country_code, coalesce(city, 'NA') AS city,
  coalesce(address, 'NA') AS address, coalesce(locality, 'NA') AS locality,
  coalesce(locality_verbose, 'NA') AS locality_verbose, coalesce(longitude, 'NA') AS longitude,
  coalesce(latitude, 'NA') AS latitude, coalesce(cuisines, 'NA') AS cuisines, average_cost_for_two,
  coalesce(currency, 'NA') AS currency, has_table_booking, has_online_delivery, is_delivering_now,
  switch_to_order_menu, price_range, coalesce(aggregate_rating, 'NA') AS aggregate_rating,
  coalesce(rating_text, 'NA') AS rating_text, coalesce(votes, 'NA') AS votes,
  m_rating_colour, m_cuisines, TIMESTAMPTZ '2019-07-09 01:00:00+00' AS create_datetime, 'etl_user' AS user_id,
  filedate AS p_filedate, coalesce(d.country, 'NA') AS p_country_name
FROM {{part_listing_classes}} s
JOIN country_codes d ON s.country_code = d.country_code
