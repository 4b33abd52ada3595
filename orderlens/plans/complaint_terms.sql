WITH counted AS (
  SELECT row_number() OVER () AS review, review_score, review_comment_title AS title, review_comment_message AS message
  FROM (SELECT DISTINCT review_id, review_score, review_comment_title, review_comment_message FROM order_reviews)
  WHERE review_score IS NOT NULL
),
fields AS (
  SELECT review, review_score, regexp_extract_all(lower(strip_accents(field)), '\p{L}+') AS words
  FROM (SELECT review, review_score, unnest([title, message]) AS field FROM counted)
  WHERE field IS NOT NULL
),
terms AS (
  SELECT DISTINCT review, review_score, unnest(list_concat(
    words, [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS term
  FROM fields
),
overall AS (SELECT avg(CASE WHEN review_score < 4 THEN 1.0 ELSE 0.0 END) AS share FROM (SELECT DISTINCT review, review_score FROM terms))
SELECT term, count(*) AS n_reviews, 100 * avg(CASE WHEN review_score < 4 THEN 1.0 ELSE 0.0 END) AS dissatisfied_pct,
  avg(CASE WHEN review_score < 4 THEN 1.0 ELSE 0.0 END) / nullif((SELECT share FROM overall), 0) AS lift
FROM terms GROUP BY term
