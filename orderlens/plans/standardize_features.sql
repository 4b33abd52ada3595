WITH {fact}, {model}
SELECT * FROM features
