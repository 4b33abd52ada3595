WITH {fact}
SELECT region, CAST(count(*) AS BIGINT) AS n_orders, CAST(sum(price_total) AS DECIMAL(32,2)) AS revenue,
  avg(CAST(price_total AS DOUBLE)) AS avg_ticket, avg(review_score) AS avg_score,
  100.0 * avg(is_satisfied) AS satisfied_pct, 100.0 * avg(is_late) AS late_pct,
  avg(delivery_days) AS avg_delivery_days, avg(CAST(freight_total AS DOUBLE)) AS avg_freight
FROM fact GROUP BY region
