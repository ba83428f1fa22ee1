-- Exact total published spend per city.
SELECT city, CAST(sum(CAST(total_spent AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM segment_snapshot GROUP BY city
