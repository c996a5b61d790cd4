, firsts AS (SELECT customer_id, min(order_date) AS first_order_date FROM stg_orders WHERE order_date IS NOT NULL GROUP BY customer_id)
SELECT CAST(date_trunc('month', c.registration_date) AS DATE) AS registration_month,
    count(*) AS registered, count(f.first_order_date) AS buyers,
    CAST(quantile_cont(f.first_order_date - c.registration_date, 0.5) AS DOUBLE) AS median_lag_days
FROM stg_customers c LEFT JOIN firsts f ON c.customer_id = f.customer_id
GROUP BY 1
