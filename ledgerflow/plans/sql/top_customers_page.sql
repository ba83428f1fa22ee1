-- First page (10 rows) of published rows by spend, then customer, then city.
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id NULLS LAST, city NULLS LAST) AS BIGINT) AS position,
       customer_id, city, total_spent
FROM segment_snapshot
ORDER BY position
LIMIT 10
