SELECT * FROM customer_retention_churn
