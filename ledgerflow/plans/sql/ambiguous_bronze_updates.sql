-- Ids a file carries in 2+ distinct typed versions while the id already exists
-- (in bronze, or in a file earlier in landing order).
WITH f AS (
    SELECT *,
           regexp_replace(order_date, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS d_t,
           regexp_replace(amount, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS a_t
    FROM order_feed
), p AS (
    SELECT *,
           CASE WHEN regexp_full_match(d_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
                THEN CAST(try_strptime(substr(d_t, 1, 10), '%Y-%m-%d') AS DATE) END AS d_v,
           CASE WHEN regexp_full_match(a_t, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(a_t AS DOUBLE) END AS a_v
    FROM f
), ok AS (
    SELECT * FROM p
    WHERE id IS NOT NULL
      AND (d_t IS NULL OR d_t = '' OR d_v IS NOT NULL)
      AND (a_t IS NULL OR a_t = '' OR a_v IS NOT NULL)
), v AS (
    SELECT src_file, landed_at, id, count(DISTINCT (id, customer_id, d_v, a_v, city)) AS versions
    FROM ok GROUP BY src_file, landed_at, id
), firsts AS (
    SELECT id, min((landed_at, src_file)) AS first_file FROM ok GROUP BY id
)
SELECT v.src_file, v.id, v.versions
FROM v JOIN firsts USING (id)
WHERE v.versions >= 2
  AND (EXISTS (SELECT 1 FROM bronze_snapshot b WHERE b.id = v.id) OR (v.landed_at, v.src_file) > firsts.first_file)
