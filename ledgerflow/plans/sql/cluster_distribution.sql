-- Rows per published segment label.
SELECT customer_cluster, count(*) AS count FROM segment_snapshot GROUP BY customer_cluster
