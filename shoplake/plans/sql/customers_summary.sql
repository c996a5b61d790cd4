SELECT * FROM customers_summary
