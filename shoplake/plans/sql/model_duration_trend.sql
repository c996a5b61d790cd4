SELECT run_id, entry_no, model_name, execution_date, execution_time,
    avg(execution_time) OVER (PARTITION BY model_name ORDER BY execution_date, run_id, entry_no
                              ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_7
FROM run_log WHERE starts_with(unique_id, 'model.') AND execution_time IS NOT NULL
