SELECT * FROM base_order_items
