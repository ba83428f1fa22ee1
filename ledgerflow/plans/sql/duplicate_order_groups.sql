-- (customer_id, order_date, amount) values shared by two or more distinct ids.
SELECT customer_id, order_date, amount, list_sort(list(DISTINCT id)) AS ids, max(id) AS kept_id
FROM bronze_snapshot WHERE id IS NOT NULL
GROUP BY customer_id, order_date, amount
HAVING count(DISTINCT id) >= 2
