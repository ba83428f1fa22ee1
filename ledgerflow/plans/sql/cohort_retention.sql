-- Customers per month of first order and month of later orders, with the size of the cohort.
WITH orders AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month
    FROM silver_snapshot
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(month) AS cohort_month FROM orders GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS customers,
    any_value(cohort_size) AS cohort_size
FROM orders JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
