, spans AS (
    SELECT *, lead(drop_date) OVER (PARTITION BY order_id ORDER BY drop_date) AS until FROM orders_writes
),
sales AS (SELECT * FROM spans WHERE order_status = 'completed'),
touched AS (
    SELECT customer_id, drop_date FROM sales UNION SELECT customer_id, until FROM sales WHERE until IS NOT NULL
),
states AS (
    SELECT t.drop_date, t.customer_id, count(s.order_id) AS total_orders, CAST(sum(s.total_amount) AS DECIMAL(38,2)) AS total_spent,
        min(s.order_date) AS first_order_date, max(s.order_date) AS last_order_date
    FROM touched t LEFT JOIN sales s ON t.customer_id IS NOT DISTINCT FROM s.customer_id
        AND s.drop_date <= t.drop_date AND (s.until IS NULL OR s.until > t.drop_date)
    GROUP BY t.drop_date, t.customer_id
),
compared AS (
    SELECT *, (total_orders, total_spent, first_order_date, last_order_date) AS now,
        lag((total_orders, total_spent, first_order_date, last_order_date)) OVER w AS before, coalesce(lag(total_orders) OVER w, 0) AS had
    FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY drop_date)
)
SELECT drop_date, customer_id,
    CASE WHEN had = 0 THEN 'added' WHEN total_orders = 0 THEN 'removed' ELSE 'changed' END AS change,
    total_orders, total_spent, first_order_date, last_order_date
FROM compared WHERE (had > 0 OR total_orders > 0) AND now IS DISTINCT FROM before
