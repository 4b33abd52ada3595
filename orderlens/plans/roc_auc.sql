WITH {fact}, {model},
pos AS (SELECT probability FROM stand_in WHERE label = 1),
neg AS (SELECT probability FROM stand_in WHERE label = 0)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
  (SELECT sum(CASE WHEN p.probability > q.probability THEN 1.0 WHEN p.probability = q.probability THEN 0.5 ELSE 0 END)
   FROM pos p, neg q) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
