SELECT * FROM customer_order_summary
