WITH {fact}, {model},
t AS (SELECT DISTINCT probability AS threshold FROM stand_in),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM stand_in)
SELECT 'infinity'::DOUBLE AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM tot
UNION ALL
SELECT t.threshold,
  (SELECT count(*) FROM stand_in s WHERE s.label = 0 AND s.probability >= t.threshold) / nullif((SELECT N FROM tot), 0) AS fpr,
  (SELECT count(*) FROM stand_in s WHERE s.label = 1 AND s.probability >= t.threshold) / nullif((SELECT P FROM tot), 0) AS tpr
FROM t
