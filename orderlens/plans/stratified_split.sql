WITH {fact}, {model}
SELECT * FROM strat
