SELECT * FROM int_customer_order_summary
