SELECT run_id, generated_at,
    CASE WHEN results IS NULL OR len(results) = 0 THEN 'no_results' ELSE 'failures' END AS reason,
    CAST(CASE WHEN results IS NULL OR len(results) = 0 THEN 0
         ELSE len(list_filter(results, lambda e: e.status IN ('error', 'fail'))) END AS BIGINT) AS failed_entries,
    CASE WHEN results IS NULL OR len(results) = 0 THEN NULL
         ELSE list_filter(results, lambda e: e.status IN ('error', 'fail'))[1].unique_id END AS first_failed_unique_id
FROM run_results
WHERE results IS NULL OR len(results) = 0 OR len(list_filter(results, lambda e: e.status IN ('error', 'fail'))) > 0
