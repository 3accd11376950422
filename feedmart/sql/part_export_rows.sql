-- Non-empty export lines typed as the raw table, with the raw first field and date token.
SELECT file_name, line_no,
  CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS restaurant_id, CASE WHEN p[2] <> '\N' THEN p[2] END AS restaurant_name, CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS country_code, CASE WHEN p[4] <> '\N' THEN p[4] END AS city,
  CASE WHEN p[5] <> '\N' THEN p[5] END AS address, CASE WHEN p[6] <> '\N' THEN p[6] END AS locality, CASE WHEN p[7] <> '\N' THEN p[7] END AS locality_verbose, CASE WHEN p[8] <> '\N' THEN p[8] END AS longitude, CASE WHEN p[9] <> '\N' THEN p[9] END AS latitude,
  CASE WHEN p[10] <> '\N' THEN p[10] END AS cuisines, CASE WHEN regexp_full_match(p[11], '[+-]?[0-9]+') THEN TRY_CAST(p[11] AS INTEGER) END AS average_cost_for_two, CASE WHEN p[12] <> '\N' THEN p[12] END AS currency,
  CASE WHEN regexp_full_match(p[13], '[+-]?[0-9]+') THEN TRY_CAST(p[13] AS INTEGER) END AS has_table_booking, CASE WHEN regexp_full_match(p[14], '[+-]?[0-9]+') THEN TRY_CAST(p[14] AS INTEGER) END AS has_online_delivery,
  CASE WHEN regexp_full_match(p[15], '[+-]?[0-9]+') THEN TRY_CAST(p[15] AS INTEGER) END AS is_delivering_now, CASE WHEN regexp_full_match(p[16], '[+-]?[0-9]+') THEN TRY_CAST(p[16] AS INTEGER) END AS switch_to_order_menu,
  CASE WHEN regexp_full_match(p[17], '[+-]?[0-9]+') THEN TRY_CAST(p[17] AS INTEGER) END AS price_range, CASE WHEN p[18] <> '\N' THEN p[18] END AS aggregate_rating, CASE WHEN p[19] <> '\N' THEN p[19] END AS rating_text, CASE WHEN p[20] <> '\N' THEN p[20] END AS votes,
  CASE WHEN regexp_full_match(tok, '[0-9]+') THEN TRY_CAST(tok AS INTEGER) END AS filedate,
  p[1] AS first_field, tok
FROM {{part_export_fields}} WHERE length(t) > 0
