SELECT * EXCLUDE (file_name, line_no, first_field, tok) FROM {{part_export_rows}}
WHERE regexp_full_match(tok, '[0-9]{8}') AND try_strptime(tok, '%Y%m%d') IS NOT NULL
  AND first_field <> 'restaurant_id'
