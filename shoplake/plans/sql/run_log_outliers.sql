, timed AS (SELECT * FROM run_log WHERE starts_with(unique_id, 'model.') AND execution_time IS NOT NULL),
stats AS (SELECT model_name, avg(execution_time) AS model_mean, stddev_samp(execution_time) AS model_stddev, count(*) AS n
          FROM timed GROUP BY model_name)
SELECT t.run_id, t.entry_no, t.model_name, t.execution_time, s.model_mean, s.model_stddev
FROM timed t JOIN stats s ON t.model_name = s.model_name
WHERE s.n >= 2 AND t.execution_time > s.model_mean + 3 * s.model_stddev
