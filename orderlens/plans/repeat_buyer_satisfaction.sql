WITH {fact},
p AS (SELECT customer_unique_id, count(*) AS n FROM fact GROUP BY customer_unique_id)
SELECT CASE WHEN p.n >= 2 THEN 'repeat' ELSE 'single' END AS buyer_type,
  CAST(count(DISTINCT p.customer_unique_id) AS BIGINT) AS n_persons,
  CAST(count(*) AS BIGINT) AS n_orders, avg(f.review_score) AS avg_score,
  100.0 * avg(f.is_satisfied) AS satisfied_pct
FROM fact f JOIN p ON p.customer_unique_id = f.customer_unique_id
GROUP BY 1
