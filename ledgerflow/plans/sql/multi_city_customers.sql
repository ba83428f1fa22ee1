-- Customers whose gold rows carry two or more distinct city texts.
SELECT customer_id, count(DISTINCT city) AS cities, list_sort(list(DISTINCT city)) AS city_list
FROM gold_snapshot
WHERE customer_id IS NOT NULL AND city IS NOT NULL
GROUP BY customer_id
HAVING count(DISTINCT city) >= 2
