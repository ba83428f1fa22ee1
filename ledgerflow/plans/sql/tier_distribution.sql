-- Gold rows per stored tier.
SELECT customer_segment, count(*) AS count FROM gold_snapshot GROUP BY customer_segment
