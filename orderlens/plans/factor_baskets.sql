WITH {fact}, {rules}
SELECT order_id, items FROM baskets
