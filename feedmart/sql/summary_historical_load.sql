SELECT * FROM {{part_summary_spec}}
