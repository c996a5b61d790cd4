, per AS (SELECT order_id, count(*) AS item_lines, CAST(sum(net_amount) AS DECIMAL(38,6)) AS items_net
          FROM stg_order_items GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(coalesce(p.item_lines, 0) AS BIGINT) AS item_lines, p.items_net,
    CAST(o.total_amount - p.items_net AS DECIMAL(38,6)) AS difference,
    CASE WHEN coalesce(p.item_lines, 0) = 0 THEN 'no_items'
         WHEN o.total_amount IS NULL OR p.items_net IS NULL THEN 'no_amount'
         WHEN abs(o.total_amount - p.items_net) <= 0.01 THEN 'match' ELSE 'mismatch' END AS status
FROM stg_orders o LEFT JOIN per p ON o.order_id = p.order_id
