SELECT file_name,
  CASE WHEN regexp_full_match(tok, '[0-9]+') THEN TRY_CAST(tok AS INTEGER) END AS filedate
FROM (SELECT DISTINCT file_name, coalesce(string_split(split_part(file_name, '.', 1), '_')[2], '') AS tok FROM export_lines)
