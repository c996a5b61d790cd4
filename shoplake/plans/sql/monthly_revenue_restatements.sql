, at_report AS (
    SELECT *, CAST(date_trunc('month', drop_date) AS DATE) AS report_month FROM orders_writes
    QUALIFY row_number() OVER (PARTITION BY order_id, date_trunc('month', drop_date) ORDER BY drop_date DESC) = 1
),
shares AS (
    SELECT order_id, report_month, coalesce(order_status = 'completed', false) AS sale,
        CASE WHEN order_status = 'completed' THEN CAST(date_trunc('month', order_date) AS DATE) END AS sales_month,
        coalesce(total_amount, 0) AS amount
    FROM at_report
),
pairs AS (
    SELECT *, row_number() OVER w = 1 AS is_new, lag(sale) OVER w AS was_sale, lag(sales_month) OVER w AS old_month, lag(amount) OVER w AS old_amount
    FROM shares WINDOW w AS (PARTITION BY order_id ORDER BY report_month)
),
signed AS (
    SELECT order_id, report_month, sales_month, amount, is_new, was_sale AND NOT sale AS is_reversed FROM pairs
    UNION ALL
    SELECT order_id, report_month, old_month, -old_amount, is_new, was_sale AND NOT sale FROM pairs
),
moves AS (
    SELECT order_id, report_month, sales_month, sum(amount) AS amount, bool_or(is_new) AS is_new, coalesce(bool_or(is_reversed), false) AS is_reversed
    FROM signed WHERE sales_month IS NOT NULL GROUP BY ALL HAVING sum(amount) <> 0
),
sums AS (
    SELECT sales_month, report_month,
        coalesce(sum(amount) FILTER (WHERE is_new), 0) AS new_revenue,
        coalesce(sum(amount) FILTER (WHERE is_reversed), 0) AS reversed_revenue,
        coalesce(sum(amount) FILTER (WHERE NOT is_new AND NOT is_reversed), 0) AS changed_revenue,
        sum(amount) AS moved
    FROM moves GROUP BY sales_month, report_month
)
SELECT sales_month, report_month, new_revenue, reversed_revenue, changed_revenue,
    sum(moved) OVER (PARTITION BY sales_month ORDER BY report_month) AS revenue
FROM sums
