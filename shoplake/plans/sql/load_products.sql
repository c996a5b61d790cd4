SELECT * FROM base_products
