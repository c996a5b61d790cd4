SELECT gender_cleaned,
    CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'under_18' WHEN age < 25 THEN '18_24'
         WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44' WHEN age < 55 THEN '45_54'
         WHEN age < 65 THEN '55_64' ELSE '65_plus' END AS age_band,
    count(*) AS customers
FROM customers_summary GROUP BY 1, 2
