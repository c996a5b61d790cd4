, versions AS (
    SELECT *, lag((customer_id, order_date, shipping_address, order_status, payment_method, total_amount))
            OVER (PARTITION BY order_id ORDER BY drop_date) AS prev,
        row_number() OVER (PARTITION BY order_id ORDER BY drop_date) AS n
    FROM orders_writes
),
marked AS (
    SELECT *, n = 1 OR prev IS DISTINCT FROM (customer_id, order_date, shipping_address, order_status, payment_method, total_amount)
        AS changed FROM versions
),
stamps AS (SELECT order_id, max(drop_date) FILTER (WHERE changed) AS stamp FROM marked GROUP BY order_id)
SELECT b.order_id, b.customer_id, b.order_date, b.shipping_address, b.order_status, b.payment_method, b.total_amount,
    strftime(s.stamp, '%Y-%m-%d') AS batch_id
FROM base_orders b JOIN stamps s ON b.order_id = s.order_id
UNION ALL
SELECT order_id, customer_id, order_date, shipping_address, order_status, payment_method, total_amount,
    strftime(drop_date, '%Y-%m-%d') FROM orders_recs WHERE order_id IS NULL
