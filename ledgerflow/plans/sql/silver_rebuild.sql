-- Bronze reduced to one row per (customer_id, order_date, amount): highest id
-- wins (null id lowest), then smallest city (null last).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, order_date, amount
        ORDER BY id DESC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM bronze_snapshot
)
SELECT id, customer_id, order_date, amount, city,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(year(order_date) AS INTEGER) AS order_year
FROM ranked WHERE rn = 1
