, versions AS (
    SELECT drop_date, order_id, (customer_id, order_date, shipping_address, order_status, payment_method, total_amount) AS v,
        lag((customer_id, order_date, shipping_address, order_status, payment_method, total_amount))
            OVER (PARTITION BY order_id ORDER BY drop_date) AS prev
    FROM orders_writes
),
per_keys AS (
    SELECT drop_date,
        count(*) FILTER (WHERE prev IS NULL) AS new_keys,
        count(*) FILTER (WHERE prev IS NOT NULL AND v IS DISTINCT FROM prev) AS modified_keys,
        count(*) FILTER (WHERE prev IS NOT NULL AND v IS NOT DISTINCT FROM prev) AS unchanged_keys
    FROM versions GROUP BY drop_date
),
received AS (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS drop_date, count(*) AS rows_received FROM order_feed GROUP BY 1),
nulls AS (SELECT drop_date, count(*) AS null_key_rows FROM orders_recs WHERE order_id IS NULL GROUP BY 1),
held AS (SELECT drop_date, count(*) AS quarantined_keys FROM orders_outcomes WHERE variants > 1 GROUP BY 1)
SELECT r.drop_date, r.rows_received, coalesce(n.null_key_rows, 0) AS null_key_rows,
    coalesce(h.quarantined_keys, 0) AS quarantined_keys, coalesce(k.new_keys, 0) AS new_keys,
    coalesce(k.modified_keys, 0) AS modified_keys, coalesce(k.unchanged_keys, 0) AS unchanged_keys
FROM received r LEFT JOIN nulls n ON r.drop_date = n.drop_date LEFT JOIN held h ON r.drop_date = h.drop_date
LEFT JOIN per_keys k ON r.drop_date = k.drop_date
