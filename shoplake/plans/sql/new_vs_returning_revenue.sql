, dated AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM stg_orders
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS first_month FROM dated GROUP BY customer_id)
SELECT d.month,
    count(*) FILTER (WHERE d.month = f.first_month) AS new_orders,
    CAST(coalesce(sum(total_amount) FILTER (WHERE d.month = f.first_month), 0) AS DECIMAL(38,2)) AS new_revenue,
    count(*) FILTER (WHERE d.month <> f.first_month) AS returning_orders,
    CAST(coalesce(sum(total_amount) FILTER (WHERE d.month <> f.first_month), 0) AS DECIMAL(38,2)) AS returning_revenue
FROM dated d JOIN firsts f ON d.customer_id = f.customer_id
GROUP BY d.month
