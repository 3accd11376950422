-- Latest file date, then latest load, then most votes, then delivering now; rows still tied
-- are ordered by their remaining columns so the choice is deterministic.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY filedate DESC, loaded_at DESC,
    CASE WHEN regexp_full_match(votes, '[+-]?[0-9]+') THEN TRY_CAST(votes AS BIGINT) END DESC NULLS LAST,
    is_delivering_now DESC NULLS LAST,
    restaurant_name DESC NULLS LAST,
    country_code DESC NULLS LAST,
    city DESC NULLS LAST,
    address DESC NULLS LAST,
    locality DESC NULLS LAST,
    locality_verbose DESC NULLS LAST,
    longitude DESC NULLS LAST,
    latitude DESC NULLS LAST,
    cuisines DESC NULLS LAST,
    average_cost_for_two DESC NULLS LAST,
    currency DESC NULLS LAST,
    has_table_booking DESC NULLS LAST,
    has_online_delivery DESC NULLS LAST,
    is_delivering_now DESC NULLS LAST,
    switch_to_order_menu DESC NULLS LAST,
    price_range DESC NULLS LAST,
    aggregate_rating DESC NULLS LAST,
    rating_text DESC NULLS LAST,
    votes DESC NULLS LAST,
    filedate DESC NULLS LAST,
    source_file DESC NULLS LAST,
    loaded_at DESC NULLS LAST) AS rn
  FROM listing_rows WHERE restaurant_id IS NOT NULL
) WHERE rn = 1
