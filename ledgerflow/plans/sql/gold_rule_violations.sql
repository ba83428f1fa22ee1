-- Gold rows breaking each business rule.
WITH c AS (
    SELECT count(*) FILTER (WHERE total_spent <= 0) AS r1,
           count(*) FILTER (WHERE total_orders <= 0) AS r2,
           count(*) FILTER (WHERE avg_order_value <= 0) AS r3,
           count(*) FILTER (WHERE city_rank < 1) AS r4,
           count(*) FILTER (WHERE overall_rank < 1) AS r5,
           count(*) FILTER (WHERE customer_segment NOT IN ('High Value', 'Medium Value', 'Low Value')) AS r6
    FROM gold_snapshot
), l AS (
    SELECT 'total_spent_positive' AS rule, r1 AS violations FROM c
    UNION ALL SELECT 'total_orders_positive', r2 FROM c
    UNION ALL SELECT 'avg_order_value_positive', r3 FROM c
    UNION ALL SELECT 'city_rank_min', r4 FROM c
    UNION ALL SELECT 'overall_rank_min', r5 FROM c
    UNION ALL SELECT 'segment_valid', r6 FROM c
)
SELECT rule, violations, violations > 0 AS failed FROM l
