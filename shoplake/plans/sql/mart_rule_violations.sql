, counted AS (
    SELECT 'customer_metrics' AS model, 'total_orders' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_orders IS NULL) AS violations FROM customer_metrics
    UNION ALL
    SELECT 'customer_metrics' AS model, 'returned_orders' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE returned_orders IS NULL) AS violations FROM customer_metrics
    UNION ALL
    SELECT 'customer_metrics' AS model, 'returned_orders' AS column_name, 'range' AS rule, count(*) FILTER (WHERE returned_orders < 0 OR returned_orders > 500) AS violations FROM customer_metrics
    UNION ALL
    SELECT 'customer_metrics' AS model, 'total_spent' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_spent IS NULL) AS violations FROM customer_metrics
    UNION ALL
    SELECT 'customer_metrics' AS model, 'avg_order_value' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE avg_order_value IS NULL) AS violations FROM customer_metrics
    UNION ALL
    SELECT 'customer_metrics' AS model, 'avg_order_value' AS column_name, 'range' AS rule, count(*) FILTER (WHERE avg_order_value < 0 OR avg_order_value > 10000) AS violations FROM customer_metrics
    UNION ALL
    SELECT 'customer_metrics' AS model, 'total_items_purchased' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_items_purchased IS NULL) AS violations FROM customer_metrics
    UNION ALL
    SELECT 'customer_metrics' AS model, 'total_items_purchased' AS column_name, 'range' AS rule, count(*) FILTER (WHERE total_items_purchased < 0 OR total_items_purchased > 10000) AS violations FROM customer_metrics
    UNION ALL
    SELECT 'customer_metrics' AS model, 'first_order_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE first_order_date IS NULL) AS violations FROM customer_metrics
    UNION ALL
    SELECT 'customer_metrics' AS model, 'first_order_date' AS column_name, 'range' AS rule, count(*) FILTER (WHERE first_order_date < DATE '2015-01-01' OR first_order_date > DATE '2025-08-01') AS violations FROM customer_metrics
    UNION ALL
    SELECT 'customer_metrics' AS model, 'last_order_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE last_order_date IS NULL) AS violations FROM customer_metrics
    UNION ALL
    SELECT 'customer_metrics' AS model, 'last_order_date' AS column_name, 'range' AS rule, count(*) FILTER (WHERE last_order_date < DATE '2015-01-01' OR last_order_date > DATE '2025-08-01') AS violations FROM customer_metrics
    UNION ALL
    SELECT 'customer_metrics' AS model, 'days_since_last_order' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE days_since_last_order IS NULL) AS violations FROM customer_metrics
    UNION ALL
    SELECT 'customer_metrics' AS model, 'customer_segment' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_segment IS NULL) AS violations FROM customer_metrics
    UNION ALL
    SELECT 'customer_metrics' AS model, 'lifecycle_stage' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE lifecycle_stage IS NULL) AS violations FROM customer_metrics
    UNION ALL
    SELECT 'monthly_sales_summary' AS model, 'month' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE month IS NULL) AS violations FROM monthly_sales_summary
    UNION ALL
    SELECT 'monthly_sales_summary' AS model, 'month' AS column_name, 'range' AS rule, count(*) FILTER (WHERE month < DATE '2015-01-01' OR month > DATE '2025-08-01') AS violations FROM monthly_sales_summary
    UNION ALL
    SELECT 'monthly_sales_summary' AS model, 'total_orders' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_orders IS NULL) AS violations FROM monthly_sales_summary
    UNION ALL
    SELECT 'monthly_sales_summary' AS model, 'total_orders' AS column_name, 'range' AS rule, count(*) FILTER (WHERE total_orders < 0 OR total_orders > 100000) AS violations FROM monthly_sales_summary
    UNION ALL
    SELECT 'monthly_sales_summary' AS model, 'total_spent' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_spent IS NULL) AS violations FROM monthly_sales_summary
    UNION ALL
    SELECT 'monthly_sales_summary' AS model, 'total_spent' AS column_name, 'range' AS rule, count(*) FILTER (WHERE total_spent < 0 OR total_spent > 50000000) AS violations FROM monthly_sales_summary
    UNION ALL
    SELECT 'monthly_sales_summary' AS model, 'avg_order_value' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE avg_order_value IS NULL) AS violations FROM monthly_sales_summary
    UNION ALL
    SELECT 'monthly_sales_summary' AS model, 'avg_order_value' AS column_name, 'range' AS rule, count(*) FILTER (WHERE avg_order_value < 0 OR avg_order_value > 10000) AS violations FROM monthly_sales_summary
    UNION ALL
    SELECT 'monthly_sales_summary' AS model, 'unique_customers' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE unique_customers IS NULL) AS violations FROM monthly_sales_summary
    UNION ALL
    SELECT 'monthly_sales_summary' AS model, 'unique_customers' AS column_name, 'range' AS rule, count(*) FILTER (WHERE unique_customers < 0 OR unique_customers > 100000) AS violations FROM monthly_sales_summary
    UNION ALL
    SELECT 'order_items_summary' AS model, 'order_day' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_day IS NULL) AS violations FROM order_items_summary
    UNION ALL
    SELECT 'order_items_summary' AS model, 'order_day' AS column_name, 'range' AS rule, count(*) FILTER (WHERE order_day < DATE '2015-01-01' OR order_day > DATE '2025-08-01') AS violations FROM order_items_summary
    UNION ALL
    SELECT 'order_items_summary' AS model, 'total_quantity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_quantity IS NULL) AS violations FROM order_items_summary
    UNION ALL
    SELECT 'order_items_summary' AS model, 'total_quantity' AS column_name, 'range' AS rule, count(*) FILTER (WHERE total_quantity < 0 OR total_quantity > 1000000) AS violations FROM order_items_summary
    UNION ALL
    SELECT 'order_items_summary' AS model, 'total_revenue' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_revenue IS NULL) AS violations FROM order_items_summary
    UNION ALL
    SELECT 'order_items_summary' AS model, 'total_revenue' AS column_name, 'range' AS rule, count(*) FILTER (WHERE total_revenue < 0 OR total_revenue > 5000000) AS violations FROM order_items_summary
    UNION ALL
    SELECT 'order_items_summary' AS model, 'total_discount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_discount IS NULL) AS violations FROM order_items_summary
    UNION ALL
    SELECT 'order_items_summary' AS model, 'total_discount' AS column_name, 'range' AS rule, count(*) FILTER (WHERE total_discount < 0 OR total_discount > 1000000) AS violations FROM order_items_summary
    UNION ALL
    SELECT 'order_items_summary' AS model, 'total_order_items' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_order_items IS NULL) AS violations FROM order_items_summary
    UNION ALL
    SELECT 'order_items_summary' AS model, 'total_order_items' AS column_name, 'range' AS rule, count(*) FILTER (WHERE total_order_items < 1 OR total_order_items > 100000) AS violations FROM order_items_summary
    UNION ALL
    SELECT 'payment_method_analysis' AS model, 'payment_method' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE payment_method IS NULL) AS violations FROM payment_method_analysis
    UNION ALL
    SELECT 'payment_method_analysis' AS model, 'total_orders' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_orders IS NULL) AS violations FROM payment_method_analysis
    UNION ALL
    SELECT 'payment_method_analysis' AS model, 'total_orders' AS column_name, 'range' AS rule, count(*) FILTER (WHERE total_orders < 0 OR total_orders > 1000000) AS violations FROM payment_method_analysis
    UNION ALL
    SELECT 'payment_method_analysis' AS model, 'total_revenue' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_revenue IS NULL) AS violations FROM payment_method_analysis
    UNION ALL
    SELECT 'payment_method_analysis' AS model, 'total_revenue' AS column_name, 'range' AS rule, count(*) FILTER (WHERE total_revenue < 0 OR total_revenue > 100000000) AS violations FROM payment_method_analysis
    UNION ALL
    SELECT 'products_performance' AS model, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM products_performance
    UNION ALL
    SELECT 'products_performance' AS model, 'total_units_sold' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_units_sold IS NULL) AS violations FROM products_performance
    UNION ALL
    SELECT 'products_performance' AS model, 'total_units_sold' AS column_name, 'range' AS rule, count(*) FILTER (WHERE total_units_sold < 0) AS violations FROM products_performance
    UNION ALL
    SELECT 'products_performance' AS model, 'gross_revenue' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE gross_revenue IS NULL) AS violations FROM products_performance
    UNION ALL
    SELECT 'products_performance' AS model, 'gross_revenue' AS column_name, 'range' AS rule, count(*) FILTER (WHERE gross_revenue < 0) AS violations FROM products_performance
    UNION ALL
    SELECT 'products_performance' AS model, 'net_revenue' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE net_revenue IS NULL) AS violations FROM products_performance
    UNION ALL
    SELECT 'products_performance' AS model, 'net_revenue' AS column_name, 'range' AS rule, count(*) FILTER (WHERE net_revenue < 0) AS violations FROM products_performance
    UNION ALL
    SELECT 'products_performance' AS model, 'average_discount_rate_on_product' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE average_discount_rate_on_product IS NULL) AS violations FROM products_performance
    UNION ALL
    SELECT 'products_performance' AS model, 'average_discount_rate_on_product' AS column_name, 'range' AS rule, count(*) FILTER (WHERE average_discount_rate_on_product < 0 OR average_discount_rate_on_product > 1) AS violations FROM products_performance
    UNION ALL
    SELECT 'geographical_performance' AS model, 'country' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE country IS NULL) AS violations FROM geographical_performance
    UNION ALL
    SELECT 'customer_retention_churn' AS model, 'activity_month' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE activity_month IS NULL) AS violations FROM customer_retention_churn
    UNION ALL
    SELECT 'customer_retention_churn' AS model, 'new_customers' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE new_customers IS NULL) AS violations FROM customer_retention_churn
    UNION ALL
    SELECT 'customer_retention_churn' AS model, 'retained_customers' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE retained_customers IS NULL) AS violations FROM customer_retention_churn
    UNION ALL
    SELECT 'customer_retention_churn' AS model, 'total_active_customers_this_month' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_active_customers_this_month IS NULL) AS violations FROM customer_retention_churn
    UNION ALL
    SELECT 'customer_retention_churn' AS model, 'total_active_customers_last_month' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_active_customers_last_month IS NULL) AS violations FROM customer_retention_churn
)
SELECT *, CASE WHEN violations = 0 THEN 'pass' WHEN model = 'customer_metrics' AND column_name = 'avg_order_value' AND rule = 'not_null' THEN 'warn' ELSE 'fail' END AS status
FROM counted
