WITH r AS (
  SELECT job_id, regexp_extract(job_id, '^application_([^_]+)_([^_]+)$', 1) AS cluster,
    min(job_start_time) AS s, max(job_end_time) AS e, list(DISTINCT job_step) AS steps
  FROM job_runs
  WHERE regexp_full_match(job_id, 'application_[^_]+_[^_]+') AND job_start_time IS NOT NULL
  GROUP BY job_id HAVING max(job_end_time) IS NOT NULL
), rs AS (SELECT job_id, cluster, s, e, unnest(steps) AS job_step FROM r)
SELECT a.job_step, a.cluster, a.job_id AS job_id_a, b.job_id AS job_id_b
FROM rs a JOIN rs b ON a.job_step = b.job_step AND a.cluster = b.cluster AND a.job_id < b.job_id
WHERE greatest(a.s, b.s) < least(a.e, b.e)
