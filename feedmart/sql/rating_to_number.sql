SELECT aggregate_rating,
  CASE WHEN regexp_full_match(trim(aggregate_rating), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(trim(aggregate_rating) AS DOUBLE) END AS rating_value
FROM (SELECT DISTINCT aggregate_rating FROM listing_rows)
