SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, p.category,
    CAST(sum(i.quantity) AS BIGINT) AS units,
    CAST(sum(i.unit_price * i.quantity) AS DECIMAL(38,2)) AS gross_revenue,
    count(DISTINCT i.order_id) AS orders
FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
LEFT JOIN stg_products p ON i.product_id = p.product_id
GROUP BY 1, 2
