WITH {fact}
SELECT * FROM fact
