, feed_writes AS (
    SELECT 'order_feed' AS feed, drop_date, CAST(order_id AS VARCHAR) AS k,
        to_json((customer_id, order_date, shipping_address, order_status, payment_method, total_amount)) AS v
    FROM orders_writes
    UNION ALL SELECT 'order_item_feed', drop_date, CAST(order_item_id AS VARCHAR),
        to_json((order_id, product_id, quantity, unit_price, discount)) FROM order_items_writes
    UNION ALL SELECT 'customer_feed', drop_date, CAST(customer_id AS VARCHAR),
        to_json((first_name, last_name, email, gender, date_of_birth, registration_date, country, city)) FROM customers_writes
    UNION ALL SELECT 'product_feed', drop_date, CAST(product_id AS VARCHAR),
        to_json((product_name, category, brand, price, currency, is_active)) FROM products_writes
),
versions AS (SELECT *, lag(v) OVER (PARTITION BY feed, k ORDER BY drop_date) AS prev,
                    row_number() OVER (PARTITION BY feed, k ORDER BY drop_date) AS n FROM feed_writes),
per_keys AS (
    SELECT feed, drop_date, count(*) FILTER (WHERE n = 1) AS new_keys,
        count(*) FILTER (WHERE n > 1 AND v <> prev) AS modified_keys,
        count(*) FILTER (WHERE n > 1 AND v = prev) AS unchanged_keys
    FROM versions GROUP BY 1, 2
),
received AS (
    SELECT 'order_feed' AS feed, CAST(timezone('UTC', loaded_at) AS DATE) AS drop_date, count(*) AS rows_received FROM order_feed GROUP BY 1, 2
    UNION ALL SELECT 'order_item_feed', CAST(timezone('UTC', loaded_at) AS DATE), count(*) FROM order_item_feed GROUP BY 1, 2
    UNION ALL SELECT 'customer_feed', CAST(timezone('UTC', loaded_at) AS DATE), count(*) FROM customer_feed GROUP BY 1, 2
    UNION ALL SELECT 'product_feed', CAST(timezone('UTC', loaded_at) AS DATE), count(*) FROM product_feed GROUP BY 1, 2
),
nulls AS (
    SELECT 'order_feed' AS feed, drop_date, count(*) AS n FROM orders_recs WHERE order_id IS NULL GROUP BY 1, 2
    UNION ALL SELECT 'order_item_feed', drop_date, count(*) FROM order_items_recs WHERE order_item_id IS NULL GROUP BY 1, 2
    UNION ALL SELECT 'customer_feed', drop_date, count(*) FROM customers_recs WHERE customer_id IS NULL GROUP BY 1, 2
    UNION ALL SELECT 'product_feed', drop_date, count(*) FROM products_recs WHERE product_id IS NULL GROUP BY 1, 2
),
held AS (
    SELECT 'order_feed' AS feed, drop_date, count(*) AS n FROM orders_outcomes WHERE variants > 1 GROUP BY 1, 2
    UNION ALL SELECT 'order_item_feed', drop_date, count(*) FROM order_items_outcomes WHERE variants > 1 GROUP BY 1, 2
    UNION ALL SELECT 'customer_feed', drop_date, count(*) FROM customers_outcomes WHERE variants > 1 GROUP BY 1, 2
    UNION ALL SELECT 'product_feed', drop_date, count(*) FROM products_outcomes WHERE variants > 1 GROUP BY 1, 2
)
SELECT r.feed, r.drop_date, r.rows_received, coalesce(n.n, 0) AS null_key_rows, coalesce(h.n, 0) AS quarantined_keys,
    coalesce(k.new_keys, 0) AS new_keys, coalesce(k.modified_keys, 0) AS modified_keys, coalesce(k.unchanged_keys, 0) AS unchanged_keys
FROM received r
LEFT JOIN nulls n ON r.feed = n.feed AND r.drop_date = n.drop_date
LEFT JOIN held h ON r.feed = h.feed AND r.drop_date = h.drop_date
LEFT JOIN per_keys k ON r.feed = k.feed AND r.drop_date = k.drop_date
