, baskets AS (
    SELECT DISTINCT i.order_id, i.product_id FROM stg_order_items i
    WHERE i.product_id IS NOT NULL AND i.order_id IN (SELECT order_id FROM stg_orders)
),
held AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, companion_id) AS rank FROM pairs)
SELECT r.product_id, CAST(r.rank AS INT) AS rank, r.companion_id, r.together AS orders_together, a.n AS product_orders, r.together / a.n AS confidence,
    (r.together / a.n) / (b.n / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM ranked r JOIN held a ON r.product_id = a.product_id JOIN held b ON r.companion_id = b.product_id WHERE r.rank <= 5
