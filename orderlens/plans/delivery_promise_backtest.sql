WITH {fact},
orders AS (
  SELECT *, date_trunc('month', purchase_ts) AS m FROM fact WHERE customer_state IS NOT NULL
),
promises AS (
  SELECT g.customer_state, m, quantile_disc(f.delivery_days, CAST(0.95 AS DECIMAL(3, 2))) AS days
  FROM (SELECT DISTINCT customer_state, m FROM orders) g
  JOIN fact f ON f.customer_state = g.customer_state AND f.delivered_ts < g.m
  GROUP BY ALL
)
SELECT customer_state, CAST(m AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_orders,
  avg(floor((epoch_us(estimated_ts) - epoch_us(purchase_ts)) / 86400000000.0)) AS avg_promised_days,
  100.0 * avg(is_late) AS late_pct, any_value(days) AS new_promise_days,
  100.0 * avg(CASE WHEN days IS NOT NULL THEN CAST(delivery_days > days AS INTEGER) END) AS new_late_pct
FROM orders LEFT JOIN promises USING (customer_state, m)
GROUP BY customer_state, m
