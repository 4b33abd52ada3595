WITH {fact}
SELECT delay_days, CAST(count(*) AS BIGINT) AS n_orders, avg(review_score) AS avg_score,
  100.0 * avg(is_satisfied) AS satisfied_pct
FROM fact GROUP BY delay_days
