-- Each gold contract column: expected type, actual type (contract names), ok.
WITH expected(position, column_name, expected) AS (
    VALUES (1, 'customer_id', 'int or bigint'), (2, 'city', 'string'), (3, 'total_orders', 'bigint'),
           (4, 'total_spent', 'double'), (5, 'avg_order_value', 'double'), (6, 'days_since_last_order', 'int'),
           (7, 'customer_segment', 'string'), (8, 'city_rank', 'int'), (9, 'overall_rank', 'int')
), actual AS (
    SELECT column_name,
           CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS actual
    FROM information_schema.columns WHERE table_name = 'gold_snapshot'
)
SELECT CAST(e.position AS INTEGER) AS position, e.column_name, e.expected, a.actual,
       COALESCE(a.actual = e.expected OR (e.expected = 'int or bigint' AND a.actual IN ('int', 'bigint')), FALSE) AS ok
FROM expected e LEFT JOIN actual a USING (column_name)
