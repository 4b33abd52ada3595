WITH {fact}
SELECT category, CAST(count(*) AS BIGINT) AS n_orders, avg(review_score) AS avg_score,
  100.0 * avg(is_satisfied) AS satisfied_pct, 100.0 * avg(is_late) AS late_pct,
  avg(delivery_days) AS avg_delivery_days
FROM fact WHERE category IS NOT NULL GROUP BY category
