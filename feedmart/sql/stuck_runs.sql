SELECT job_id, min(job_step) AS job_step, min(job_start_time) AS job_start_time, count(*) AS log_rows
FROM job_runs WHERE job_id IS NOT NULL GROUP BY job_id
HAVING bool_or(job_status = 'RUNNING') AND count(job_end_time) = 0
