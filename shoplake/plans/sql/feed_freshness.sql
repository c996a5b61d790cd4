, drops AS (
    SELECT 'order_feed' AS feed, CAST(timezone('UTC', loaded_at) AS DATE) AS drop_date, count(*) AS rows, max(loaded_at) AS last_loaded_at FROM order_feed GROUP BY 1, 2
    UNION ALL SELECT 'order_item_feed', CAST(timezone('UTC', loaded_at) AS DATE), count(*), max(loaded_at) FROM order_item_feed GROUP BY 1, 2
    UNION ALL SELECT 'customer_feed', CAST(timezone('UTC', loaded_at) AS DATE), count(*), max(loaded_at) FROM customer_feed GROUP BY 1, 2
    UNION ALL SELECT 'product_feed', CAST(timezone('UTC', loaded_at) AS DATE), count(*), max(loaded_at) FROM product_feed GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY drop_date DESC) AS rn FROM drops),
per AS (
    SELECT feed, max(drop_date) AS last_drop, max(last_loaded_at) AS last_loaded_at,
        CAST(max(rows) FILTER (WHERE rn = 1) AS BIGINT) AS rows_last_drop,
        avg(rows) FILTER (WHERE rn > 1) AS trailing_mean_rows
    FROM ranked WHERE rn <= 29 GROUP BY feed
)
SELECT feed, last_drop, last_loaded_at, rows_last_drop, trailing_mean_rows,
    CAST(DATE '2025-08-01' - last_drop AS INTEGER) AS days_since_last_drop,
    CASE WHEN DATE '2025-08-01' - last_drop > 1 THEN 'stale'
         WHEN rows_last_drop < trailing_mean_rows / 2 THEN 'short' ELSE 'fresh' END AS status
FROM per
