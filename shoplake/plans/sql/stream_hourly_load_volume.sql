SELECT date_trunc('hour', loaded_at) AS window_start, count(*) AS rows, CAST(sum(quantity) AS BIGINT) AS units,
    CAST(sum(CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL THEN quantity * unit_price END) AS DECIMAL(38,2)) AS gross_value
FROM order_item_feed GROUP BY 1
