WITH {fact}
SELECT * FROM payment_rollup
