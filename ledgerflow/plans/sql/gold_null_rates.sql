-- Null count and rate of the critical gold columns against a zero maximum.
WITH c AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE customer_id IS NULL) AS c1,
           count(*) FILTER (WHERE city IS NULL) AS c2,
           count(*) FILTER (WHERE total_spent IS NULL) AS c3,
           count(*) FILTER (WHERE total_orders IS NULL) AS c4
    FROM gold_snapshot
), l AS (
    SELECT 'customer_id' AS column_name, c1 AS nulls, n FROM c
    UNION ALL SELECT 'city', c2, n FROM c
    UNION ALL SELECT 'total_spent', c3, n FROM c
    UNION ALL SELECT 'total_orders', c4, n FROM c
)
SELECT column_name, nulls,
       CASE WHEN n > 0 THEN nulls / n END AS rate,
       COALESCE(CASE WHEN n > 0 THEN nulls / n END > 0.0, FALSE) AS failed
FROM l
