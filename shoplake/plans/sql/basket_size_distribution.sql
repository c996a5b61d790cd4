, lines AS (SELECT order_id, count(*) AS n FROM stg_order_items GROUP BY order_id),
per AS (SELECT CAST(coalesce(l.n, 0) AS BIGINT) AS lines FROM stg_orders o LEFT JOIN lines l ON o.order_id = l.order_id)
SELECT lines, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share FROM per GROUP BY lines
