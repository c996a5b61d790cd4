, early_recs AS (SELECT * FROM orders_recs WHERE drop_date <= DATE '2024-12-31'),
early_outcomes AS (SELECT drop_date, order_id, count(*) AS variants FROM early_recs WHERE order_id IS NOT NULL GROUP BY 1, 2),
early_writes AS (SELECT r.* FROM early_recs r JOIN early_outcomes k ON r.drop_date = k.drop_date AND r.order_id = k.order_id
                 WHERE k.variants = 1)
SELECT order_id, customer_id, order_date, shipping_address, order_status, payment_method, total_amount,
    strftime(drop_date, '%Y-%m-%d') AS batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY drop_date DESC) AS rn FROM early_writes) WHERE rn = 1
UNION ALL
SELECT order_id, customer_id, order_date, shipping_address, order_status, payment_method, total_amount,
    strftime(drop_date, '%Y-%m-%d') FROM early_recs WHERE order_id IS NULL
