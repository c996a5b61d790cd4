SELECT model, column_name, violations, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    SELECT 'stg_customers' AS model, 'customer_id' AS column_name,
        (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
    UNION ALL SELECT 'customers_summary', 'customer_id',
        (SELECT count(*) FROM (SELECT customer_id FROM customers_summary WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'customers_summary', 'email',
        (SELECT count(*) FROM (SELECT email FROM customers_summary WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'customer_metrics', 'customer_id',
        (SELECT count(*) FROM (SELECT customer_id FROM customer_metrics WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'monthly_sales_summary', 'month',
        (SELECT count(*) FROM (SELECT month FROM monthly_sales_summary WHERE month IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'order_items_summary', 'order_day',
        (SELECT count(*) FROM (SELECT order_day FROM order_items_summary WHERE order_day IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'payment_method_analysis', 'payment_method',
        (SELECT count(*) FROM (SELECT payment_method FROM payment_method_analysis WHERE payment_method IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'products_performance', 'product_id',
        (SELECT count(*) FROM (SELECT product_id FROM products_performance WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'customer_retention_churn', 'activity_month',
        (SELECT count(*) FROM (SELECT activity_month FROM customer_retention_churn WHERE activity_month IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
