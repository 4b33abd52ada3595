SELECT 'products' AS table_name, CAST(product_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows
FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'buyers', customer_id, count(*) FROM buyers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'category_names', product_category_name, count(*) FROM category_names WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1
UNION ALL SELECT 'state_regions', customer_state, count(*) FROM state_regions WHERE customer_state IS NOT NULL GROUP BY customer_state HAVING count(*) > 1
