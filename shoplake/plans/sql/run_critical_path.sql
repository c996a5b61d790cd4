, reads(model, reader) AS (VALUES
    ('stg_customers', 'int_customer_order_summary'), ('stg_orders', 'int_customer_order_summary'),
    ('stg_order_items', 'int_customer_order_summary'), ('stg_customers', 'customers_summary'),
    ('stg_orders', 'customer_order_summary'), ('stg_orders', 'monthly_sales_summary'), ('stg_orders', 'payment_method_analysis'),
    ('stg_order_items', 'order_items_summary'), ('stg_orders', 'order_items_summary'),
    ('stg_order_items', 'products_performance'), ('stg_orders', 'products_performance'), ('stg_products', 'products_performance'),
    ('stg_orders', 'geographical_performance'), ('stg_customers', 'geographical_performance'),
    ('int_customer_order_summary', 'customer_metrics'), ('stg_orders', 'customer_retention_churn'),
    ('customer_metrics', 'customer_retention_churn')
),
models AS (SELECT model FROM reads UNION SELECT reader FROM reads),
chains AS (
    SELECT model AS last, [model] AS path FROM models
    UNION ALL
    SELECT r.reader, list_append(c.path, r.reader) FROM chains c JOIN reads r ON c.last = r.model
),
seconds AS (
    SELECT run_id, model_name, sum(execution_time) AS s FROM run_log
    WHERE unique_id LIKE 'model.%' AND status IS DISTINCT FROM 'skipped' AND NOT isnan(execution_time) AND execution_time >= 0
        AND model_name IN (SELECT model FROM models)
    GROUP BY run_id, model_name
),
timed AS (
    SELECT s.run_id, c.path, sum(s.s) AS path_seconds
    FROM seconds s JOIN chains c ON list_contains(c.path, s.model_name) GROUP BY s.run_id, c.path
),
totals AS (SELECT run_id, sum(s) AS total_seconds FROM seconds GROUP BY run_id)
SELECT run_id, path, path_seconds, total_seconds FROM timed JOIN totals USING (run_id)
WHERE total_seconds > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(path_seconds, 9) DESC, len(path), path) = 1
