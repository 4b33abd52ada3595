WITH {fact}
SELECT CAST(count(*) AS BIGINT) AS n,
  CASE WHEN var_pop(review_score) > 0 THEN
    1 - sum((review_score - (4 - 0.1 * delay_days)) ^ 2) / (var_pop(review_score) * count(*)) END AS r2,
  avg(abs(review_score - (4 - 0.1 * delay_days))) AS mae
FROM fact WHERE review_score IS NOT NULL
