-- Published rows of the house account.
SELECT * FROM segment_snapshot WHERE customer_id = 100000042
