-- Size and mean features per published segment label.
SELECT customer_cluster, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       avg(CAST(total_orders AS DOUBLE)) AS mean_total_orders,
       avg(total_spent) AS mean_total_spent,
       avg(avg_order_value) AS mean_avg_order_value,
       avg(CAST(days_since_last_order AS DOUBLE)) AS mean_days_since_last_order
FROM segment_snapshot GROUP BY customer_cluster
