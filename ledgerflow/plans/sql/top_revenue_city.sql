-- The city with the highest published revenue.
WITH r AS (
    SELECT city, CAST(sum(CAST(total_spent AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
    FROM segment_snapshot GROUP BY city
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, city NULLS LAST) AS BIGINT) AS position, city, revenue
FROM r ORDER BY position LIMIT 1
