-- Gold rows recomputed from silver alone (as_of 2027-01-01, tiers 1200 / 600).
WITH g AS (
    SELECT customer_id, city, count(*) AS total_orders,
           sum(CAST(amount AS DECIMAL(18, 2))) AS spent,
           count(amount) AS priced,
           max(order_date) AS last_order_date
    FROM silver_snapshot
    GROUP BY customer_id, city
)
SELECT customer_id, city, total_orders,
       CAST(spent AS DOUBLE) AS total_spent,
       CAST(spent AS DOUBLE) / priced AS avg_order_value,
       last_order_date,
       CAST(DATE '2027-01-01' - last_order_date AS INTEGER) AS days_since_last_order,
       CASE WHEN spent > 1200 THEN 'High Value' WHEN spent > 600 THEN 'Medium Value' ELSE 'Low Value' END AS customer_segment,
       CAST(rank() OVER (PARTITION BY city ORDER BY spent DESC NULLS LAST) AS INTEGER) AS city_rank,
       CAST(rank() OVER (ORDER BY spent DESC NULLS LAST) AS INTEGER) AS overall_rank
FROM g
