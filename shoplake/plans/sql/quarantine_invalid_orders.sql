, checked AS (
    SELECT o.order_id, o.batch_id, list_sort(list_filter([
        CASE WHEN o.order_id IS NULL THEN 'null_order_id' END,
        CASE WHEN o.customer_id IS NULL THEN 'null_customer_id' END,
        CASE WHEN o.customer_id IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM base_customers c WHERE c.customer_id = o.customer_id) THEN 'unknown_customer' END,
        CASE WHEN o.order_date IS NULL OR o.order_date < DATE '2015-01-01' OR o.order_date > DATE '2025-08-01' THEN 'bad_date' END,
        CASE WHEN o.total_amount IS NULL OR o.total_amount < 0.01 OR o.total_amount > 1000000 THEN 'bad_amount' END,
        CASE WHEN o.payment_method IS NULL OR o.payment_method NOT IN ('bank_transfer', 'paypal', 'Cash on Delivery', 'credit_card')
             THEN 'bad_payment_method' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM base_orders o
)
SELECT order_id, batch_id, reasons FROM checked WHERE len(reasons) > 0
