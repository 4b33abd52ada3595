WITH {fact},
days AS (
  SELECT CAST(purchase_ts AS DATE) AS purchase_date, CAST(count(*) AS BIGINT) AS n_orders,
    100.0 * avg(is_late) AS late_pct, 100.0 * avg(is_satisfied) AS satisfied_pct
  FROM fact GROUP BY 1
)
SELECT purchase_date, n_orders,
  CAST(count(order_id) AS BIGINT) AS n_underway,
  CAST(count(order_id) FILTER (WHERE CAST(estimated_ts AS DATE) < purchase_date) AS BIGINT) AS n_overdue,
  any_value(days.late_pct) AS late_pct, any_value(days.satisfied_pct) AS satisfied_pct
FROM days LEFT JOIN fact ON CAST(purchase_ts AS DATE) < purchase_date AND CAST(delivered_ts AS DATE) >= purchase_date
GROUP BY purchase_date, n_orders
