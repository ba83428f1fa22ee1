-- Landed feed rows with date and amount text read under the parse rules.
WITH f AS (
    SELECT *,
           regexp_replace(order_date, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS d_t,
           regexp_replace(amount, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS a_t
    FROM order_feed
)
SELECT id, customer_id,
       CASE WHEN regexp_full_match(d_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
            THEN CAST(try_strptime(substr(d_t, 1, 10), '%Y-%m-%d') AS DATE) END AS order_date,
       CASE WHEN regexp_full_match(a_t, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(a_t AS DOUBLE) END AS amount,
       city, src_file, landed_at
FROM f
