-- Gold rows per activity status with a 90-day window.
SELECT CASE WHEN days_since_last_order <= 90 THEN 'Active' WHEN days_since_last_order > 90 THEN 'Warm' END AS status,
       count(*) AS rows
FROM gold_snapshot GROUP BY 1
