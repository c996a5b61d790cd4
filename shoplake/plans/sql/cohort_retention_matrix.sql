, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM stg_orders
             WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
cells AS (SELECT c.cohort_month,
              CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since,
              count(*) AS active_customers
          FROM active a JOIN cohorts c ON a.customer_id = c.customer_id GROUP BY 1, 2)
SELECT cells.cohort_month, months_since, active_customers, cohort_size, active_customers / cohort_size AS retention
FROM cells JOIN sizes ON cells.cohort_month = sizes.cohort_month
