WITH {fact}
SELECT * FROM fact ORDER BY order_id LIMIT 5
