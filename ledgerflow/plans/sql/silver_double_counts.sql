-- Order ids held in silver with more than one (order_date, amount) version.
SELECT id, count(DISTINCT (order_date, amount)) AS versions, count(*) AS rows
FROM silver_snapshot WHERE id IS NOT NULL
GROUP BY id HAVING count(DISTINCT (order_date, amount)) > 1
