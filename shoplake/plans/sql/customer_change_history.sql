, versions AS (
    SELECT *, lag((first_name, last_name, email, gender, date_of_birth, registration_date, country, city))
            OVER (PARTITION BY customer_id ORDER BY drop_date) AS prev,
        row_number() OVER (PARTITION BY customer_id ORDER BY drop_date) AS n
    FROM customers_writes
),
starts AS (
    SELECT * FROM versions
    WHERE n = 1 OR prev IS DISTINCT FROM (first_name, last_name, email, gender, date_of_birth, registration_date, country, city)
)
SELECT customer_id, first_name, last_name, email, gender, date_of_birth, registration_date, country, city,
    drop_date AS valid_from, lead(drop_date) OVER (PARTITION BY customer_id ORDER BY drop_date) AS valid_to,
    lead(drop_date) OVER (PARTITION BY customer_id ORDER BY drop_date) IS NULL AS is_current
FROM starts
