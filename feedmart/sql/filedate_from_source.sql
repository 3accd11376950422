SELECT DISTINCT file_name,
  CASE file_name WHEN 'file1.json' THEN 20190609 WHEN 'file2.json' THEN 20190610 WHEN 'file3.json' THEN 20190611
    WHEN 'file4.json' THEN 20190612 WHEN 'file5.json' THEN 20190613 ELSE 20190620 END AS filedate
FROM feed_lines
