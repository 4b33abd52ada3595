WITH {fact}
SELECT customer_state, min(region) AS region, CAST(count(*) AS BIGINT) AS n_orders,
  avg(review_score) AS avg_score, 100.0 * avg(is_satisfied) AS satisfied_pct,
  100.0 * avg(is_late) AS late_pct
FROM fact WHERE customer_state IS NOT NULL GROUP BY customer_state
