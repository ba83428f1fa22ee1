-- z-scores of the four segmentation features over complete, finite gold rows.
WITH p AS (
    SELECT customer_id, city,
           CAST(total_orders AS DOUBLE) AS x1, total_spent AS x2, avg_order_value AS x3,
           CAST(days_since_last_order AS DOUBLE) AS x4
    FROM gold_snapshot
    WHERE total_orders IS NOT NULL AND total_spent IS NOT NULL AND avg_order_value IS NOT NULL
      AND days_since_last_order IS NOT NULL AND NOT isnan(total_spent) AND NOT isnan(avg_order_value)
), s AS (
    SELECT avg(x1) AS m1, stddev_pop(x1) AS s1, avg(x2) AS m2, stddev_pop(x2) AS s2,
           avg(x3) AS m3, stddev_pop(x3) AS s3, avg(x4) AS m4, stddev_pop(x4) AS s4
    FROM p
)
SELECT customer_id, city,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (x1 - m1) / s1 END AS z_total_orders,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (x2 - m2) / s2 END AS z_total_spent,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (x3 - m3) / s3 END AS z_avg_order_value,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (x4 - m4) / s4 END AS z_days_since_last_order
FROM p, s
