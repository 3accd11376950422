SELECT * FROM listing_rows WHERE filedate <> 20190620
UNION ALL
SELECT * FROM listing_rows WHERE filedate = 20190620 AND NOT suffix(source_file, '-resent.csv')
