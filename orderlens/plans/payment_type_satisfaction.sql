WITH {fact}
SELECT payment_type, CAST(count(*) AS BIGINT) AS n_orders, avg(review_score) AS avg_score,
  100.0 * avg(is_satisfied) AS satisfied_pct, 100.0 * avg(is_installment) AS installment_pct
FROM fact WHERE payment_type IS NOT NULL GROUP BY payment_type
