SELECT model_name, CAST(timezone('UTC', execution_date) AS DATE) AS run_date, count(*) AS runs,
    count(*) FILTER (WHERE status = 'error') AS errors, count(*) FILTER (WHERE status = 'skipped') AS skipped,
    avg(execution_time) AS avg_execution_time, max(execution_time) AS max_execution_time
FROM run_log WHERE starts_with(unique_id, 'model.')
GROUP BY 1, 2
