-- Export lines split on tabs after removing one trailing carriage return.
SELECT file_name, line_no, t, string_split(t, chr(9)) AS p,
  coalesce(string_split(split_part(file_name, '.', 1), '_')[2], '') AS tok
FROM (SELECT *, regexp_replace(line, '\r$', '') AS t FROM export_lines)
