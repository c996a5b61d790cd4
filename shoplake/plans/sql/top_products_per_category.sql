SELECT category, CAST(rnk AS INTEGER) AS rank, product_id, product_name, net_revenue, total_units_sold FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY net_revenue DESC NULLS LAST, product_id ASC) AS rnk
    FROM products_performance WHERE product_id IS NOT NULL
) WHERE rnk <= 5
