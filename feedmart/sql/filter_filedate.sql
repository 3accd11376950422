SELECT * FROM listing_rows WHERE filedate = 20190620
