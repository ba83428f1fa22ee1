-- Stored silver plus deduplicated bronze rows whose non-null key is absent.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, order_date, amount
        ORDER BY id DESC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM bronze_snapshot
), src AS (
    SELECT id, customer_id, order_date, amount, city,
           CAST(month(order_date) AS INTEGER) AS order_month,
           CAST(year(order_date) AS INTEGER) AS order_year
    FROM ranked WHERE rn = 1
)
SELECT * FROM silver_snapshot
UNION ALL
SELECT s.* FROM src s
WHERE NOT EXISTS (
    SELECT 1 FROM silver_snapshot t
    WHERE t.customer_id = s.customer_id AND t.order_date = s.order_date AND t.amount = s.amount)
