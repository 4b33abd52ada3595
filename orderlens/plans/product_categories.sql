WITH {fact}
SELECT * FROM product_categories
