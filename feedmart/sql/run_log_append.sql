SELECT job_id, job_step, spark_submit_command, job_start_time, job_end_time, job_status FROM job_runs
UNION ALL
SELECT job_id, job_step, NULL AS spark_submit_command, job_start_time, job_end_time, job_status
FROM {{status_record_parse}}
