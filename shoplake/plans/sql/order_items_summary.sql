SELECT * FROM order_items_summary
