, checked AS (
    SELECT i.order_item_id, i.batch_id, list_sort(list_filter([
        CASE WHEN i.order_item_id IS NULL THEN 'null_item_id' END,
        CASE WHEN i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM base_orders o WHERE o.order_id = i.order_id)
             THEN 'unknown_order' END,
        CASE WHEN i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM base_products p WHERE p.product_id = i.product_id)
             THEN 'unknown_product' END,
        CASE WHEN i.quantity IS NULL OR i.quantity < 0 OR i.quantity > 1000 THEN 'bad_quantity' END,
        CASE WHEN i.unit_price IS NULL OR i.unit_price <= 0 THEN 'bad_price' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM base_order_items i
)
SELECT order_item_id, batch_id, reasons FROM checked WHERE len(reasons) > 0
