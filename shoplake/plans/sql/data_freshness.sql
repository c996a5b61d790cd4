SELECT model_name,
    max(execution_date) AS last_run_at,
    arg_max(status, (execution_date, run_id, entry_no)) AS last_status,
    max(execution_date) FILTER (WHERE status = 'success') AS last_success_at,
    (epoch_us(TIMESTAMPTZ '2025-08-02 00:00:00+00') - epoch_us(max(execution_date) FILTER (WHERE status = 'success'))) / 3600000000.0
        AS hours_since_success
FROM run_log WHERE starts_with(unique_id, 'model.')
GROUP BY model_name
