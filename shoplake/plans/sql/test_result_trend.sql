SELECT unique_id, count(*) AS runs,
    count(*) FILTER (WHERE status IN ('fail', 'error')) AS failures,
    count(*) FILTER (WHERE status = 'warn') AS warnings,
    arg_max(status, (execution_date, run_id, entry_no)) AS last_status,
    max(execution_date) AS last_run_at
FROM run_log WHERE starts_with(unique_id, 'test.')
GROUP BY unique_id
