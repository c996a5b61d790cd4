SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS drop_date, count(*) AS rows_received,
    count(*) FILTER (WHERE order_date IS NULL) AS null_date_rows,
    count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - order_date > 7) AS late_rows,
    CAST(max(CAST(timezone('UTC', loaded_at) AS DATE) - order_date) AS INTEGER) AS max_lateness_days
FROM order_feed GROUP BY 1
