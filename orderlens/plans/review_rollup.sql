WITH {fact}
SELECT * FROM review_rollup
