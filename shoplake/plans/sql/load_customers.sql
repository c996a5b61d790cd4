SELECT * FROM base_customers
