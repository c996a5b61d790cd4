, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM stg_orders
             WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
spine AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM active),
counts AS (SELECT month, count(*) AS n FROM active GROUP BY month)
SELECT s.month,
    coalesce(c.n, 0) AS active_customers,
    coalesce(p.n, 0) AS previous_month_active,
    (SELECT count(*) FROM active a JOIN active b ON a.customer_id = b.customer_id
        AND a.month = s.month AND b.month = CAST(s.month - INTERVAL 1 MONTH AS DATE)) AS retained_customers,
    CASE WHEN coalesce(p.n, 0) > 0 THEN
        (SELECT count(*) FROM active a JOIN active b ON a.customer_id = b.customer_id
            AND a.month = s.month AND b.month = CAST(s.month - INTERVAL 1 MONTH AS DATE)) / p.n END AS retention_rate,
    (SELECT count(*) FROM active a WHERE a.month = CAST(s.month - INTERVAL 3 MONTH AS DATE)
        AND NOT EXISTS (SELECT 1 FROM active b WHERE b.customer_id = a.customer_id
                        AND b.month > a.month AND b.month <= s.month)) AS churned_customers
FROM spine s
LEFT JOIN counts c ON c.month = s.month
LEFT JOIN counts p ON p.month = CAST(s.month - INTERVAL 1 MONTH AS DATE)
