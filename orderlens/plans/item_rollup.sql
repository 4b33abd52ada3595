WITH {fact}
SELECT * FROM item_rollup
