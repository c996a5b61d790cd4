SELECT model, column_name, violations, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    SELECT 'stg_customers' AS model, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM stg_customers
    UNION ALL SELECT 'stg_customers', 'email', count(*) FILTER (WHERE email IS NULL) FROM stg_customers
    UNION ALL SELECT 'stg_customers', 'registration_date', count(*) FILTER (WHERE registration_date IS NULL) FROM stg_customers
    UNION ALL SELECT 'stg_order_items', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM stg_order_items
    UNION ALL SELECT 'stg_products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM stg_products
    UNION ALL SELECT 'int_customer_order_summary', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM int_customer_order_summary
    UNION ALL SELECT 'customers_summary', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM customers_summary
    UNION ALL SELECT 'customers_summary', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM customers_summary
    UNION ALL SELECT 'customers_summary', 'email', count(*) FILTER (WHERE email IS NULL) FROM customers_summary
    UNION ALL SELECT 'customers_summary', 'email_domain', count(*) FILTER (WHERE email_domain IS NULL) FROM customers_summary
    UNION ALL SELECT 'customers_summary', 'age', count(*) FILTER (WHERE age IS NULL) FROM customers_summary
    UNION ALL SELECT 'customers_summary', 'registration_date', count(*) FILTER (WHERE registration_date IS NULL) FROM customers_summary
    UNION ALL SELECT 'customers_summary', 'country', count(*) FILTER (WHERE country IS NULL) FROM customers_summary
    UNION ALL SELECT 'customer_order_summary', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM customer_order_summary
    UNION ALL SELECT 'customer_order_summary', 'total_spent', count(*) FILTER (WHERE total_spent IS NULL) FROM customer_order_summary
    UNION ALL SELECT 'customer_order_summary', 'avg_order_value', count(*) FILTER (WHERE avg_order_value IS NULL) FROM customer_order_summary
    UNION ALL SELECT 'customer_order_summary', 'first_order_date', count(*) FILTER (WHERE first_order_date IS NULL) FROM customer_order_summary
    UNION ALL SELECT 'customer_order_summary', 'last_order_date', count(*) FILTER (WHERE last_order_date IS NULL) FROM customer_order_summary
)
