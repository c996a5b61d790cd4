, bought AS (
    SELECT customer_id, order_date FROM stg_orders
    WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM stg_customers) AND order_date <= DATE '2025-07-31'
),
ends AS (
    SELECT last_day(CAST(m AS DATE)) AS month_end, last_day(CAST(m AS DATE) - INTERVAL 1 DAY) AS before
    FROM generate_series((SELECT date_trunc('month', min(order_date)) FROM bought), DATE '2025-07-01', INTERVAL 1 MONTH) t(m)
),
days AS (
    SELECT month_end, customer_id, month_end - max(order_date) AS now,
        before - max(order_date) FILTER (WHERE order_date <= before) AS earlier
    FROM ends JOIN bought ON order_date <= month_end GROUP BY month_end, before, customer_id
),
stages AS (
    SELECT month_end,
        CASE WHEN earlier IS NULL THEN 'Never_Purchased' WHEN earlier <= 30 THEN 'Active' WHEN earlier <= 90 THEN 'At_Risk' WHEN earlier <= 365 THEN 'Inactive' ELSE 'Lost' END AS from_stage,
        CASE WHEN now <= 30 THEN 'Active' WHEN now <= 90 THEN 'At_Risk' WHEN now <= 365 THEN 'Inactive' ELSE 'Lost' END AS to_stage
    FROM days
)
SELECT month_end, from_stage, to_stage, count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_stage) AS share
FROM stages GROUP BY month_end, from_stage, to_stage
