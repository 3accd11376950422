SELECT * FROM {{part_summary_as_coded}}
