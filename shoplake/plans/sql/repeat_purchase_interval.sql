, dated AS (SELECT * FROM stg_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
days AS (SELECT DISTINCT customer_id, order_date FROM dated),
gaps AS (SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM days),
per AS (SELECT customer_id, count(*) AS order_days, quantile_cont(gap, 0.5) AS median_gap_days,
               avg(gap) AS mean_gap_days, max(gap) AS max_gap_days FROM gaps GROUP BY customer_id),
counts AS (SELECT customer_id, count(*) AS orders FROM dated GROUP BY customer_id)
SELECT p.customer_id, c.orders, p.order_days, CAST(p.median_gap_days AS DOUBLE) AS median_gap_days,
    CAST(p.mean_gap_days AS DOUBLE) AS mean_gap_days, CAST(p.max_gap_days AS INTEGER) AS max_gap_days
FROM per p JOIN counts c ON p.customer_id = c.customer_id WHERE p.order_days >= 2
