SELECT * FROM monthly_sales_summary
