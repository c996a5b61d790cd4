, versions AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY drop_date) AS prev_price,
        row_number() OVER (PARTITION BY product_id ORDER BY drop_date) AS n
    FROM products_writes
),
starts AS (SELECT * FROM versions WHERE n = 1 OR prev_price IS DISTINCT FROM price)
SELECT product_id, price, currency, drop_date AS valid_from,
    lead(drop_date) OVER (PARTITION BY product_id ORDER BY drop_date) AS valid_to
FROM starts
