WITH {fact}, {model}
SELECT * FROM score_split
