SELECT country, CAST(rnk AS INTEGER) AS rank, customer_id, total_spent, total_orders FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_spent DESC NULLS LAST, customer_id ASC) AS rnk
    FROM customer_metrics
) WHERE rnk <= 10
