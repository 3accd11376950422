SELECT * EXCLUDE (first_field, tok) FROM {{part_export_rows}}
