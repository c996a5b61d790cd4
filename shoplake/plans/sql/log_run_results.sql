SELECT * FROM run_log
