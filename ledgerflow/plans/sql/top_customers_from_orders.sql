-- Top ten gold rows computed from bronze alone (dedup as silver, then gold).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, order_date, amount
        ORDER BY id DESC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM bronze_snapshot
), silver AS (
    SELECT * FROM ranked WHERE rn = 1
), g AS (
    SELECT customer_id, city, count(*) AS total_orders,
           sum(CAST(amount AS DECIMAL(18, 2))) AS spent,
           count(amount) AS priced,
           max(order_date) AS last_order_date
    FROM silver GROUP BY customer_id, city
), gold AS (
    SELECT customer_id, city, total_orders,
           CAST(spent AS DOUBLE) AS total_spent,
           CAST(spent AS DOUBLE) / priced AS avg_order_value,
           last_order_date,
           CAST(DATE '2027-01-01' - last_order_date AS INTEGER) AS days_since_last_order,
           CASE WHEN spent > 1200 THEN 'High Value' WHEN spent > 600 THEN 'Medium Value' ELSE 'Low Value' END AS customer_segment,
           CAST(rank() OVER (PARTITION BY city ORDER BY spent DESC NULLS LAST) AS INTEGER) AS city_rank,
           CAST(rank() OVER (ORDER BY spent DESC NULLS LAST) AS INTEGER) AS overall_rank
    FROM g
)
SELECT CAST(row_number() OVER (ORDER BY overall_rank NULLS LAST, customer_id NULLS LAST, city NULLS LAST) AS BIGINT) AS position, *
FROM gold
ORDER BY overall_rank NULLS LAST, customer_id NULLS LAST, city NULLS LAST
LIMIT 10
