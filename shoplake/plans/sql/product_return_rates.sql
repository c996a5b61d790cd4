, per AS (
    SELECT i.product_id,
        CAST(coalesce(sum(i.quantity) FILTER (WHERE o.order_status = 'completed'), 0) AS BIGINT) AS units_completed,
        CAST(coalesce(sum(i.quantity) FILTER (WHERE o.order_status = 'returned'), 0) AS BIGINT) AS units_returned
    FROM base_order_items i JOIN base_orders o ON i.order_id = o.order_id
    WHERE i.product_id IS NOT NULL GROUP BY i.product_id
)
SELECT product_id, units_completed, units_returned, units_returned / (units_completed + units_returned) AS return_rate
FROM per WHERE units_completed + units_returned > 0
