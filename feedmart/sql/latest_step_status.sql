SELECT job_step, job_id, job_start_time, job_end_time, job_status,
  CASE job_status WHEN 'SUCCESS' THEN 'run' WHEN 'FAILED' THEN 'retry' WHEN 'RUNNING' THEN 'skip' ELSE 'reset' END AS action
FROM (
  SELECT *, row_number() OVER (PARTITION BY job_step ORDER BY job_start_time DESC NULLS LAST,
    job_end_time DESC NULLS LAST, job_id DESC NULLS LAST, job_status DESC NULLS LAST) AS rn
  FROM job_runs
) WHERE rn = 1
