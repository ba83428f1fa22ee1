-- Declarative metrics: complete typed feed rows, no dedup, per (customer_id, city).
WITH f AS (
    SELECT *,
           regexp_replace(order_date, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS d_t,
           regexp_replace(amount, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS a_t
    FROM order_feed
), t AS (
    SELECT id, customer_id, city,
           CASE WHEN regexp_full_match(d_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
                THEN CAST(try_strptime(substr(d_t, 1, 10), '%Y-%m-%d') AS DATE) END AS order_date,
           CASE WHEN regexp_full_match(a_t, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(a_t AS DOUBLE) END AS amount
    FROM f
), v AS (
    SELECT * FROM t
    WHERE id IS NOT NULL AND customer_id IS NOT NULL AND city IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL
)
SELECT customer_id, city, count(*) AS total_orders,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_spent,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) / count(*) AS avg_order_value,
       max(order_date) AS last_order_date
FROM v GROUP BY customer_id, city
