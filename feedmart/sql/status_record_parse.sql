SELECT line_id, p[1] AS job_id, p[2] AS job_step,
  CASE WHEN regexp_full_match(p[3], '[0-9]{4}/[0-9]{2}/[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN timezone('UTC', try_strptime(p[3], '%Y/%m/%d-%H:%M:%S')) END AS job_start_time,
  CASE WHEN regexp_full_match(p[4], '[0-9]{4}/[0-9]{2}/[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN timezone('UTC', try_strptime(p[4], '%Y/%m/%d-%H:%M:%S')) END AS job_end_time,
  p[5] AS job_status
FROM (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS p,
             regexp_replace(line, '\r$', '') AS t FROM status_lines)
WHERE length(t) > 0
