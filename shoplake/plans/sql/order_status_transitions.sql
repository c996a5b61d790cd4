, versions AS (
    SELECT order_id, order_status, lag(order_status) OVER (PARTITION BY order_id ORDER BY drop_date) AS prev_status,
        row_number() OVER (PARTITION BY order_id ORDER BY drop_date) AS n
    FROM orders_writes
)
SELECT prev_status AS from_status, order_status AS to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM versions WHERE n > 1 AND prev_status IS DISTINCT FROM order_status
GROUP BY 1, 2
