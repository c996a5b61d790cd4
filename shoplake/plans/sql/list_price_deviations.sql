, versions AS (
    SELECT *, lag(price) OVER w AS prev_price, row_number() OVER w AS n
    FROM products_writes WINDOW w AS (PARTITION BY product_id ORDER BY drop_date)
),
periods AS (
    SELECT product_id, price, drop_date AS valid_from, lead(drop_date) OVER (PARTITION BY product_id ORDER BY drop_date) AS valid_to
    FROM versions WHERE n = 1 OR prev_price IS DISTINCT FROM price
),
lines AS (
    SELECT i.product_id, i.quantity, i.unit_price - p.price AS gap
    FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
    LEFT JOIN periods p ON i.product_id = p.product_id AND p.valid_from <= o.order_date AND (p.valid_to IS NULL OR o.order_date < p.valid_to)
    WHERE i.product_id IS NOT NULL
)
SELECT product_id, count(*) FILTER (WHERE gap < 0) AS lines_below, count(*) FILTER (WHERE gap = 0) AS lines_at,
    count(*) FILTER (WHERE gap > 0) AS lines_above, count(*) FILTER (WHERE gap IS NULL) AS lines_unpriced,
    CAST(coalesce(sum(quantity * gap), 0) AS DECIMAL(38,2)) AS revenue_gap
FROM lines GROUP BY product_id
