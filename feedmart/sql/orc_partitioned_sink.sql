SELECT * FROM {{part_summary_spec}}
UNION ALL
SELECT * REPLACE (TIMESTAMPTZ '2019-07-10 01:00:00+00' AS create_datetime) FROM {{part_summary_spec}}
