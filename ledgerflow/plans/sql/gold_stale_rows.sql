-- Gold rows whose (customer_id, city) occurs in no silver row, null-safe.
SELECT g.* FROM gold_snapshot g
WHERE NOT EXISTS (
    SELECT 1 FROM silver_snapshot s
    WHERE s.customer_id IS NOT DISTINCT FROM g.customer_id AND s.city IS NOT DISTINCT FROM g.city)
