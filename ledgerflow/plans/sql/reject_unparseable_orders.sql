-- Feed rows whose present date or amount text cannot be read, with the reason.
WITH f AS (
    SELECT *,
           regexp_replace(order_date, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS d_t,
           regexp_replace(amount, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS a_t
    FROM order_feed
), p AS (
    SELECT *,
           d_t IS NOT NULL AND d_t <> '' AND NOT COALESCE(
               regexp_full_match(d_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
               AND try_strptime(substr(d_t, 1, 10), '%Y-%m-%d') IS NOT NULL, FALSE) AS bad_d,
           a_t IS NOT NULL AND a_t <> '' AND NOT COALESCE(
               regexp_full_match(a_t, '[+-]?[0-9]+([.][0-9]+)?') AND TRY_CAST(a_t AS DOUBLE) IS NOT NULL, FALSE) AS bad_a
    FROM f
)
SELECT id, customer_id, city, order_date, amount, src_file, landed_at,
       CASE WHEN bad_d AND bad_a THEN 'order_date,amount' WHEN bad_d THEN 'order_date' ELSE 'amount' END AS reason
FROM p
WHERE bad_d OR bad_a
