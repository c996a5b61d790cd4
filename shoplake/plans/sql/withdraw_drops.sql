, orders_without AS (
    SELECT *, strftime(drop_date, '%Y-%m-%d') AS batch_id FROM orders_writes
    WHERE drop_date NOT BETWEEN DATE '2025-03-10' AND DATE '2025-03-16'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY drop_date DESC) = 1
),
order_items_without AS (
    SELECT *, strftime(drop_date, '%Y-%m-%d') AS batch_id FROM order_items_writes
    WHERE drop_date NOT BETWEEN DATE '2025-03-10' AND DATE '2025-03-16'
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY drop_date DESC) = 1
),
customers_without AS (
    SELECT *, strftime(drop_date, '%Y-%m-%d') AS batch_id FROM customers_writes
    WHERE drop_date NOT BETWEEN DATE '2025-03-10' AND DATE '2025-03-16'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY drop_date DESC) = 1
),
products_without AS (
    SELECT *, strftime(drop_date, '%Y-%m-%d') AS batch_id FROM products_writes
    WHERE drop_date NOT BETWEEN DATE '2025-03-10' AND DATE '2025-03-16'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY drop_date DESC) = 1
)
SELECT 'orders' AS entity, b.order_id AS record_id, b.batch_id AS old_batch_id,
    CASE WHEN n.order_id IS NULL THEN 'removed' ELSE 'restored' END AS change, n.batch_id AS new_batch_id,
    CASE WHEN n.order_id IS NOT NULL THEN (n.order_id, n.customer_id, n.order_date, n.shipping_address, n.order_status, n.payment_method, n.total_amount) IS DISTINCT FROM
        (b.order_id, b.customer_id, b.order_date, b.shipping_address, b.order_status, b.payment_method, b.total_amount) END AS values_changed
FROM base_orders b LEFT JOIN orders_without n ON b.order_id = n.order_id
WHERE b.batch_id BETWEEN '2025-03-10' AND '2025-03-16'
UNION ALL
SELECT 'order_items' AS entity, b.order_item_id AS record_id, b.batch_id AS old_batch_id,
    CASE WHEN n.order_item_id IS NULL THEN 'removed' ELSE 'restored' END AS change, n.batch_id AS new_batch_id,
    CASE WHEN n.order_item_id IS NOT NULL THEN (n.order_item_id, n.order_id, n.product_id, n.quantity, n.unit_price, n.discount) IS DISTINCT FROM
        (b.order_item_id, b.order_id, b.product_id, b.quantity, b.unit_price, b.discount) END AS values_changed
FROM base_order_items b LEFT JOIN order_items_without n ON b.order_item_id = n.order_item_id
WHERE b.batch_id BETWEEN '2025-03-10' AND '2025-03-16'
UNION ALL
SELECT 'customer' AS entity, b.customer_id AS record_id, b.batch_id AS old_batch_id,
    CASE WHEN n.customer_id IS NULL THEN 'removed' ELSE 'restored' END AS change, n.batch_id AS new_batch_id,
    CASE WHEN n.customer_id IS NOT NULL THEN (n.customer_id, n.first_name, n.last_name, n.email, n.gender, n.date_of_birth, n.registration_date, n.country, n.city) IS DISTINCT FROM
        (b.customer_id, b.first_name, b.last_name, b.email, b.gender, b.date_of_birth, b.registration_date, b.country, b.city) END AS values_changed
FROM base_customers b LEFT JOIN customers_without n ON b.customer_id = n.customer_id
WHERE b.batch_id BETWEEN '2025-03-10' AND '2025-03-16'
UNION ALL
SELECT 'products' AS entity, b.product_id AS record_id, b.batch_id AS old_batch_id,
    CASE WHEN n.product_id IS NULL THEN 'removed' ELSE 'restored' END AS change, n.batch_id AS new_batch_id,
    CASE WHEN n.product_id IS NOT NULL THEN (n.product_id, n.product_name, n.category, n.brand, n.price, n.currency, n.is_active) IS DISTINCT FROM
        (b.product_id, b.product_name, b.category, b.brand, b.price, b.currency, b.is_active) END AS values_changed
FROM base_products b LEFT JOIN products_without n ON b.product_id = n.product_id
WHERE b.batch_id BETWEEN '2025-03-10' AND '2025-03-16'
