-- Orders, exact revenue and distinct customers per (year, month, city) of silver.
SELECT order_year, order_month, city, count(*) AS orders,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM silver_snapshot GROUP BY order_year, order_month, city
