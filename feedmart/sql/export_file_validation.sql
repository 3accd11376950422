SELECT file_name,
  any_value(regexp_full_match(tok, '[0-9]{8}') AND try_strptime(tok, '%Y%m%d') IS NOT NULL) AS valid_date,
  count(*) AS lines,
  count(*) FILTER (WHERE length(t) = 0) AS empty_lines,
  count(*) FILTER (WHERE length(t) > 0 AND p[1] = 'restaurant_id') AS header_lines,
  count(*) FILTER (WHERE length(t) > 0 AND p[1] <> 'restaurant_id' AND len(p) < 20) AS short_lines,
  count(*) FILTER (WHERE length(t) > 0 AND p[1] <> 'restaurant_id' AND len(p) > 20) AS long_lines,
  count(*) FILTER (WHERE length(t) > 0 AND p[1] <> 'restaurant_id' AND len(p) = 20 AND (
    (p[1] <> '' AND p[1] <> '\N' AND NOT regexp_full_match(p[1], '[+-]?[0-9]+')) OR (p[3] <> '' AND p[3] <> '\N' AND NOT regexp_full_match(p[3], '[+-]?[0-9]+')) OR (p[11] <> '' AND p[11] <> '\N' AND NOT regexp_full_match(p[11], '[+-]?[0-9]+')) OR (p[13] <> '' AND p[13] <> '\N' AND NOT regexp_full_match(p[13], '[+-]?[0-9]+')) OR (p[14] <> '' AND p[14] <> '\N' AND NOT regexp_full_match(p[14], '[+-]?[0-9]+')) OR (p[15] <> '' AND p[15] <> '\N' AND NOT regexp_full_match(p[15], '[+-]?[0-9]+')) OR (p[16] <> '' AND p[16] <> '\N' AND NOT regexp_full_match(p[16], '[+-]?[0-9]+')) OR (p[17] <> '' AND p[17] <> '\N' AND NOT regexp_full_match(p[17], '[+-]?[0-9]+')))) AS bad_int_lines
FROM {{part_export_fields}} GROUP BY file_name
