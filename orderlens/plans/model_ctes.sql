-- Scaled features (fitted on all fact rows), the stratified split and the score split.
stats AS (
  SELECT avg(CAST(delivery_days AS DOUBLE)) AS m1, stddev_pop(CAST(delivery_days AS DOUBLE)) AS s1,
         avg(CAST(delay_days AS DOUBLE)) AS m2, stddev_pop(CAST(delay_days AS DOUBLE)) AS s2,
         avg(CAST(freight_total AS DOUBLE)) AS m3, stddev_pop(CAST(freight_total AS DOUBLE)) AS s3,
         avg(CAST(price_total AS DOUBLE)) AS m4, stddev_pop(CAST(price_total AS DOUBLE)) AS s4,
         avg(CAST(n_items AS DOUBLE)) AS m5, stddev_pop(CAST(n_items AS DOUBLE)) AS s5,
         avg(CAST(installments AS DOUBLE)) AS m6, stddev_pop(CAST(installments AS DOUBLE)) AS s6
  FROM fact
),
features AS (
  SELECT order_id, is_satisfied, review_score,
    coalesce((CAST(delivery_days AS DOUBLE) - m1) / CASE WHEN coalesce(s1, 0) = 0 THEN 1 ELSE s1 END, 0) AS z_delivery_days,
    coalesce((CAST(delay_days AS DOUBLE) - m2) / CASE WHEN coalesce(s2, 0) = 0 THEN 1 ELSE s2 END, 0) AS z_delay_days,
    coalesce((CAST(freight_total AS DOUBLE) - m3) / CASE WHEN coalesce(s3, 0) = 0 THEN 1 ELSE s3 END, 0) AS z_freight_total,
    coalesce((CAST(price_total AS DOUBLE) - m4) / CASE WHEN coalesce(s4, 0) = 0 THEN 1 ELSE s4 END, 0) AS z_price_total,
    coalesce((CAST(n_items AS DOUBLE) - m5) / CASE WHEN coalesce(s5, 0) = 0 THEN 1 ELSE s5 END, 0) AS z_n_items,
    coalesce((CAST(installments AS DOUBLE) - m6) / CASE WHEN coalesce(s6, 0) = 0 THEN 1 ELSE s6 END, 0) AS z_installments
  FROM fact, stats
),
class_counts AS (SELECT is_satisfied, count(*) AS n_c FROM features GROUP BY is_satisfied),
test_total AS (SELECT sum(n_c) AS n, CAST(ceil(sum(n_c) / 4.0) AS BIGINT) AS t FROM class_counts),
quota_floor AS (
  SELECT is_satisfied, n_c, (t * n_c) // n AS fl, (t * n_c) % n AS rem FROM class_counts, test_total
),
quotas AS (
  SELECT is_satisfied,
    fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, n_c DESC, is_satisfied)
                   <= (SELECT t FROM test_total) - (SELECT sum(fl) FROM quota_floor) THEN 1 ELSE 0 END AS quota
  FROM quota_floor
),
strat AS (
  SELECT f.order_id, f.is_satisfied,
    CASE WHEN row_number() OVER (PARTITION BY f.is_satisfied ORDER BY md5('42:' || f.order_id), f.order_id) <= q.quota
         THEN 'test' ELSE 'train' END AS split
  FROM features f JOIN quotas q ON q.is_satisfied = f.is_satisfied
),
score_split AS (
  SELECT order_id, review_score,
    CASE WHEN row_number() OVER (ORDER BY md5('42:' || order_id), order_id)
              <= ceil((SELECT count(*) FROM features WHERE review_score IS NOT NULL) / 4.0)
         THEN 'test' ELSE 'train' END AS split
  FROM features WHERE review_score IS NOT NULL
),
model_rows AS (SELECT f.*, s.split FROM features f JOIN strat s ON s.order_id = f.order_id),
stand_in AS (
  SELECT order_id, is_satisfied AS label,
    (5 - least(greatest(delay_days, -5), 5)) / 10.0 AS probability,
    CASE WHEN (5 - least(greatest(delay_days, -5), 5)) / 10.0 > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM fact
),
counts AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) AS n
  FROM stand_in
)
