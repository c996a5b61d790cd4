SELECT * FROM products_performance
