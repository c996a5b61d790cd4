, drops AS (SELECT DISTINCT CAST(timezone('UTC', loaded_at) AS DATE) AS drop_date FROM order_feed),
prev AS (SELECT drop_date, lag(drop_date) OVER (ORDER BY drop_date) AS prev_drop FROM drops),
candidates AS (
    SELECT f.*, p.prev_drop FROM order_feed f JOIN prev p ON CAST(timezone('UTC', f.loaded_at) AS DATE) = p.drop_date
    WHERE f.order_status = 'completed' AND f.order_id IS NOT NULL AND f.order_date IS NOT NULL
),
on_time AS (SELECT * FROM candidates WHERE NOT coalesce(prev_drop - order_date > 7, false)),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at ASC, total_amount ASC NULLS LAST) AS rn
                   FROM on_time) WHERE rn = 1
)
SELECT order_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue FROM firsts GROUP BY order_date
