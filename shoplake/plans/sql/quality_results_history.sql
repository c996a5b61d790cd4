, results AS (
    SELECT model_name AS rule, run_id, execution_date AS run_at,
        CASE WHEN bool_or(status IN ('fail', 'error')) THEN 'fail' WHEN bool_or(status IN ('pass', 'warn')) THEN 'pass' END AS result
    FROM run_log WHERE starts_with(unique_id, 'test.') AND len(string_split(unique_id, '.')) >= 3 GROUP BY ALL
),
ordered AS (
    SELECT *, lag(result) OVER w AS previous_result, count(*) FILTER (WHERE result = 'pass') OVER w AS passes
    FROM results WHERE result IS NOT NULL WINDOW w AS (PARTITION BY rule ORDER BY run_at, run_id)
)
SELECT rule, run_id, run_at, result, previous_result, result = 'fail' AND previous_result IS NOT DISTINCT FROM 'pass' AS is_regression,
    CASE WHEN result = 'fail' THEN min(CASE WHEN result = 'fail' THEN run_at END) OVER (PARTITION BY rule, passes) END AS failing_since
FROM ordered
