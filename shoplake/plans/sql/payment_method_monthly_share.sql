, counts AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, payment_method, count(*) AS orders
             FROM stg_orders GROUP BY 1, 2)
SELECT month, payment_method, orders, orders / sum(orders) OVER (PARTITION BY month) AS share FROM counts
