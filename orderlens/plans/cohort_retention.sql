WITH {fact},
firsts AS (
  SELECT customer_unique_id, date_trunc('month', purchase_ts) AS cohort, is_satisfied AS first_satisfied
  FROM fact QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id) = 1
),
sizes AS (SELECT cohort, first_satisfied, count(*) AS persons FROM firsts GROUP BY ALL)
SELECT CAST(cohort AS DATE) AS cohort_month, first_satisfied,
  CAST(date_diff('month', cohort, date_trunc('month', purchase_ts)) AS INTEGER) AS months_since,
  CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS n_persons,
  100.0 * count(DISTINCT customer_unique_id) / any_value(persons) AS retained_pct
FROM fact JOIN firsts USING (customer_unique_id) JOIN sizes USING (cohort, first_satisfied)
GROUP BY cohort, first_satisfied, 3
