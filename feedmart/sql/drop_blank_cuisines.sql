SELECT * FROM listing_rows WHERE coalesce(regexp_matches(cuisines, '[^ \t\n\r\v\f]'), false)
