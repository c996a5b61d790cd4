SELECT 'stg_customers' AS model, 'registration_date' AS column_name, lower(CAST(typeof(registration_date) AS VARCHAR)) AS data_type,
    CASE WHEN typeof(registration_date) IN ('DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE') THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT CAST(NULL AS DATE) AS registration_date UNION ALL SELECT registration_date FROM stg_customers LIMIT 1)
