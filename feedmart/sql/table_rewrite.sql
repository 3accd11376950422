SELECT DISTINCT * FROM listing_rows
