WITH {fact}
SELECT * FROM delivered
