SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 8 AS n_cols FROM shop_orders
UNION ALL SELECT 'order_reviews', count(*), 7 FROM order_reviews
UNION ALL SELECT 'order_items', count(*), 7 FROM order_items
UNION ALL SELECT 'order_payments', count(*), 5 FROM order_payments
UNION ALL SELECT 'products', count(*), 6 FROM products
UNION ALL SELECT 'buyers', count(*), 5 FROM buyers
UNION ALL SELECT 'category_names', count(*), 2 FROM category_names
UNION ALL SELECT 'state_regions', count(*), 2 FROM state_regions
