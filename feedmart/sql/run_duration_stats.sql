WITH f AS (
  SELECT * FROM job_runs WHERE job_id IS NOT NULL AND job_start_time IS NOT NULL AND job_end_time IS NOT NULL
), final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY job_end_time DESC, job_status DESC,
    job_step DESC, job_start_time DESC) AS rn FROM f) WHERE rn = 1
)
SELECT job_step, job_status, count(*) AS runs,
  avg(epoch(job_end_time) - epoch(job_start_time)) AS mean_seconds,
  max(epoch(job_end_time) - epoch(job_start_time)) AS max_seconds
FROM final GROUP BY job_step, job_status
