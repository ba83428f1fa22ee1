-- Gold rows whose stored ranks differ from ranks recomputed over gold.
WITH r AS (
    SELECT customer_id, city, total_spent, city_rank, overall_rank,
           CAST(rank() OVER (PARTITION BY city ORDER BY total_spent DESC NULLS LAST) AS INTEGER) AS new_city_rank,
           CAST(rank() OVER (ORDER BY total_spent DESC NULLS LAST) AS INTEGER) AS new_overall_rank
    FROM gold_snapshot
)
SELECT * FROM r
WHERE city_rank IS DISTINCT FROM new_city_rank OR overall_rank IS DISTINCT FROM new_overall_rank
