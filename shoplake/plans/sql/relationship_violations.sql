SELECT child, column_name, parent, violations, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    SELECT 'customers_summary' AS child, 'customer_id' AS column_name, 'stg_customers' AS parent,
        (SELECT count(*) FROM customers_summary c WHERE c.customer_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM stg_customers p WHERE p.customer_id = c.customer_id)) AS violations
    UNION ALL SELECT 'customer_metrics', 'customer_id', 'stg_customers',
        (SELECT count(*) FROM customer_metrics c WHERE c.customer_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM stg_customers p WHERE p.customer_id = c.customer_id))
    UNION ALL SELECT 'orders', 'customer_id', 'customer',
        (SELECT count(*) FROM base_orders c WHERE c.customer_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM base_customers p WHERE p.customer_id = c.customer_id))
    UNION ALL SELECT 'order_items', 'order_id', 'orders',
        (SELECT count(*) FROM base_order_items c WHERE c.order_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM base_orders p WHERE p.order_id = c.order_id))
    UNION ALL SELECT 'order_items', 'product_id', 'products',
        (SELECT count(*) FROM base_order_items c WHERE c.product_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM base_products p WHERE p.product_id = c.product_id))
)
