WITH {fact}
SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_orders,
  avg(review_score) AS avg_score, 100.0 * avg(is_satisfied) AS satisfied_pct,
  100.0 * avg(is_late) AS late_pct, avg(delay_days) AS avg_delay_days
FROM fact GROUP BY 1
