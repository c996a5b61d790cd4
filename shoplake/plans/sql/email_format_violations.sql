SELECT customer_id, email FROM stg_customers
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
