, wide AS (
    SELECT order_id, customer_id, total_amount,
        CASE order_status WHEN 'completed' THEN 'successful' WHEN 'returned' THEN 'returned' ELSE 'failed' END AS cat
    FROM base_orders WHERE order_id IS NOT NULL AND order_status IN ('completed', 'returned', 'cancelled')
),
per AS (
    SELECT c.customer_id,
        count(*) FILTER (WHERE cat = 'successful') AS total_orders,
        count(*) FILTER (WHERE cat = 'returned') AS returned_orders,
        count(*) FILTER (WHERE cat = 'failed') AS cancelled_orders,
        count(DISTINCT w.order_id) AS total_order_attempts,
        CAST(coalesce(sum(CASE WHEN cat = 'successful' THEN coalesce(total_amount, 0) ELSE 0 END), 0) AS DECIMAL(38,2)) AS total_spent,
        CAST(coalesce(sum(CASE WHEN cat = 'returned' THEN coalesce(total_amount, 0) ELSE 0 END), 0) AS DECIMAL(38,2)) AS returned_amount
    FROM stg_customers c JOIN wide w ON c.customer_id = w.customer_id
    GROUP BY c.customer_id
)
SELECT *, CAST(((returned_orders * 2000 + total_order_attempts) // (2 * total_order_attempts)) / 1000.0 AS DOUBLE) AS return_rate
FROM per
