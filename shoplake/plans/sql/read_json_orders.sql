SELECT order_id, customer_id, order_date, shipping_address, order_status, payment_method, total_amount FROM order_feed
