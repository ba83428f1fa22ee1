-- Clusters of the latest stored run named by mean spend of their scored points.
WITH run AS (
    SELECT run_id, features FROM model_runs ORDER BY trained_at DESC, run_id DESC LIMIT 1
), f AS (
    SELECT unnest(features) AS feature, generate_subscripts(features, 1) AS pos FROM run
), sc AS (
    SELECT feature, mean, std FROM model_scalers WHERE run_id = (SELECT run_id FROM run)
), ce AS (
    SELECT cluster, unnest(center) AS c, generate_subscripts(center, 1) AS pos
    FROM model_centroids WHERE run_id = (SELECT run_id FROM run)
), p AS (
    SELECT row_number() OVER () AS pid, customer_id, city, total_spent AS spent,
           CAST(total_orders AS DOUBLE) AS x1, total_spent AS x2, avg_order_value AS x3,
           CAST(days_since_last_order AS DOUBLE) AS x4
    FROM gold_snapshot
    WHERE total_orders IS NOT NULL AND total_spent IS NOT NULL AND avg_order_value IS NOT NULL
      AND days_since_last_order IS NOT NULL AND NOT isnan(total_spent) AND NOT isnan(avg_order_value)
), pz AS (
    SELECT p.pid, f.pos,
           CASE WHEN sc.std = 0 THEN 0.0 ELSE (CASE f.feature WHEN 'total_orders' THEN x1 WHEN 'total_spent' THEN x2
                WHEN 'avg_order_value' THEN x3 ELSE x4 END - sc.mean) / sc.std END AS z
    FROM p, f JOIN sc USING (feature)
), d AS (
    SELECT pz.pid, ce.cluster, sqrt(sum((pz.z - ce.c) * (pz.z - ce.c))) AS distance
    FROM pz JOIN ce USING (pos)
    GROUP BY pz.pid, ce.cluster
), a AS (
    SELECT p.spent, d.cluster
    FROM (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY distance, cluster) AS rn FROM d) d
    JOIN p USING (pid)
    WHERE rn = 1
), m AS (
    SELECT CAST(cluster AS INTEGER) AS cluster, count(*) AS members, avg(spent) AS mean_total_spent FROM a GROUP BY cluster
)
SELECT cluster, members, mean_total_spent,
       ['High Value', 'Medium Value', 'Low Value'][row_number() OVER (ORDER BY mean_total_spent DESC, cluster)] AS label
FROM m
