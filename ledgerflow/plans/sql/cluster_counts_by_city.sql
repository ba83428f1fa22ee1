-- Rows and distinct customers per (city, segment label).
SELECT city, customer_cluster, count(*) AS rows, count(DISTINCT customer_id) AS customers
FROM segment_snapshot GROUP BY city, customer_cluster
