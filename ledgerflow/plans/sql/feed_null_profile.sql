-- Null, blank and unreadable values per feed column.
WITH f AS (
    SELECT *,
           regexp_replace(order_date, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS d_t,
           regexp_replace(amount, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS a_t,
           regexp_replace(city, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS c_t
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
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls, 0::BIGINT AS blanks, 0::BIGINT AS unparseable FROM p
UNION ALL
SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), 0, 0 FROM p
UNION ALL
SELECT 'city', count(*) FILTER (WHERE city IS NULL), count(*) FILTER (WHERE c_t = ''), 0 FROM p
UNION ALL
SELECT 'order_date', count(*) FILTER (WHERE order_date IS NULL), count(*) FILTER (WHERE d_t = ''), count(*) FILTER (WHERE bad_d) FROM p
UNION ALL
SELECT 'amount', count(*) FILTER (WHERE amount IS NULL), count(*) FILTER (WHERE a_t = ''), count(*) FILTER (WHERE bad_a) FROM p
