SELECT * FROM preferred_payment_method
