SELECT model, column_name, violations, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    SELECT 'payment_method_analysis' AS model, 'payment_method' AS column_name,
        count(*) FILTER (WHERE payment_method IS NOT NULL
            AND payment_method NOT IN ('bank_transfer', 'paypal', 'Cash on Delivery', 'credit_card')) AS violations
    FROM payment_method_analysis
    UNION ALL SELECT 'customer_metrics', 'customer_segment',
        count(*) FILTER (WHERE customer_segment IS NOT NULL
            AND customer_segment NOT IN ('VIP', 'High_Value', 'Regular', 'Low_Value', 'No_Purchase'))
    FROM customer_metrics
    UNION ALL SELECT 'customer_metrics', 'lifecycle_stage',
        count(*) FILTER (WHERE lifecycle_stage IS NOT NULL
            AND lifecycle_stage NOT IN ('Active', 'At_Risk', 'Inactive', 'Lost', 'Never_Purchased'))
    FROM customer_metrics
)
