, tagged AS (
    SELECT batch_id, 'o' AS t FROM base_orders UNION ALL SELECT batch_id, 'i' FROM base_order_items
    UNION ALL SELECT batch_id, 'c' FROM base_customers UNION ALL SELECT batch_id, 'p' FROM base_products
)
SELECT batch_id, count(*) FILTER (WHERE t = 'o') AS orders_rows, count(*) FILTER (WHERE t = 'i') AS order_items_rows,
    count(*) FILTER (WHERE t = 'c') AS customers_rows, count(*) FILTER (WHERE t = 'p') AS products_rows,
    count(*) AS total_rows
FROM tagged GROUP BY batch_id
