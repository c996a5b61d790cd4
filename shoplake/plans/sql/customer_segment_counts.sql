SELECT customer_segment, lifecycle_stage, count(*) AS customers, CAST(sum(total_spent) AS DECIMAL(38,2)) AS total_spent,
    avg(total_orders) AS avg_orders
FROM customer_metrics GROUP BY 1, 2
