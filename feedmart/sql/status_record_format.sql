SELECT job_id,
  coalesce(job_id, '') || chr(9) || coalesce(job_step, '') || chr(9)
  || coalesce(strftime(timezone('UTC', job_start_time), '%Y/%m/%d-%H:%M:%S'), '') || chr(9)
  || coalesce(strftime(timezone('UTC', job_end_time), '%Y/%m/%d-%H:%M:%S'), 'NA') || chr(9)
  || coalesce(job_status, '') AS line
FROM job_runs
