SELECT * FROM payment_method_analysis
