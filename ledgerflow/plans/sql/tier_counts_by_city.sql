-- Rows and distinct customers per (city, rule-based tier) in gold.
SELECT city, customer_segment, count(*) AS rows, count(DISTINCT customer_id) AS customers
FROM gold_snapshot GROUP BY city, customer_segment
