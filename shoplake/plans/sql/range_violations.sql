SELECT model, column_name, lo, hi, violations, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    SELECT 'stg_orders' AS model, 'total_amount' AS column_name, '0.01' AS lo, '1000000' AS hi,
        count(*) FILTER (WHERE total_amount < 0.01 OR total_amount > 1000000) AS violations FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'quantity', '0', '1000', count(*) FILTER (WHERE quantity < 0 OR quantity > 1000) FROM stg_order_items
    UNION ALL SELECT 'customers_summary', 'age', '18', '100', count(*) FILTER (WHERE age < 18 OR age > 100) FROM customers_summary
    UNION ALL SELECT 'customers_summary', 'registration_date', '1995-01-01', '2025-08-01',
        count(*) FILTER (WHERE registration_date < DATE '1995-01-01' OR registration_date > DATE '2025-08-01') FROM customers_summary
    UNION ALL SELECT 'customer_order_summary', 'total_spent', '0', '1000000',
        count(*) FILTER (WHERE total_spent < 0 OR total_spent > 1000000) FROM customer_order_summary
    UNION ALL SELECT 'customer_order_summary', 'avg_order_value', '0', '5000',
        count(*) FILTER (WHERE avg_order_value < 0 OR avg_order_value > 5000) FROM customer_order_summary
    UNION ALL SELECT 'customer_order_summary', 'first_order_date', '2015-01-01', '2025-08-01',
        count(*) FILTER (WHERE first_order_date < DATE '2015-01-01' OR first_order_date > DATE '2025-08-01') FROM customer_order_summary
    UNION ALL SELECT 'customer_order_summary', 'last_order_date', '2015-01-01', '2025-08-01',
        count(*) FILTER (WHERE last_order_date < DATE '2015-01-01' OR last_order_date > DATE '2025-08-01') FROM customer_order_summary
    UNION ALL SELECT 'customer_metrics', 'total_orders', '0', '1000',
        count(*) FILTER (WHERE total_orders < 0 OR total_orders > 1000) FROM customer_metrics
    UNION ALL SELECT 'customer_metrics', 'total_spent', '0', '10000000',
        count(*) FILTER (WHERE total_spent < 0 OR total_spent > 10000000) FROM customer_metrics
    UNION ALL SELECT 'customer_metrics', 'days_since_last_order', '0', '5000',
        count(*) FILTER (WHERE days_since_last_order < 0 OR days_since_last_order > 5000) FROM customer_metrics
)
