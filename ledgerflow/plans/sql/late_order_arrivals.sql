-- Per landing date (UTC): new orders, late ones (over 7 days), worst lateness, future-dated.
WITH f AS (
    SELECT *, regexp_replace(order_date, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS d_t FROM order_feed
), t AS (
    SELECT id, landed_at,
           CASE WHEN regexp_full_match(d_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
                THEN CAST(try_strptime(substr(d_t, 1, 10), '%Y-%m-%d') AS DATE) END AS order_date
    FROM f
), n AS (
    SELECT CAST(timezone('UTC', landed_at) AS DATE) AS land_date, order_date
    FROM t
    WHERE id IS NOT NULL AND order_date IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bronze_snapshot b WHERE b.id = t.id)
)
SELECT land_date, count(*) AS new_rows,
       count(*) FILTER (WHERE land_date - order_date > 7) AS late_rows,
       CAST(max(land_date - order_date) AS INTEGER) AS max_lateness_days,
       count(*) FILTER (WHERE land_date - order_date < 0) AS future_rows
FROM n GROUP BY land_date
