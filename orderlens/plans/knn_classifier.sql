WITH {fact}, {model},
train AS (SELECT * FROM model_rows WHERE split = 'train'),
test AS (SELECT * FROM model_rows WHERE split = 'test'),
pairs AS (
  SELECT q.order_id AS qid, t.order_id AS tid, t.is_satisfied AS tl,
    (q.z_delivery_days - t.z_delivery_days) ^ 2 + (q.z_delay_days - t.z_delay_days) ^ 2
      + (q.z_freight_total - t.z_freight_total) ^ 2 + (q.z_price_total - t.z_price_total) ^ 2
      + (q.z_n_items - t.z_n_items) ^ 2 + (q.z_installments - t.z_installments) ^ 2 AS d2
  FROM test q, train t
),
ranked AS (SELECT qid, tl, row_number() OVER (PARTITION BY qid ORDER BY d2, tid) AS rn FROM pairs),
votes AS (SELECT qid, avg(tl) AS probability FROM ranked WHERE rn <= 15 GROUP BY qid)
SELECT t.order_id, CAST(t.is_satisfied AS INTEGER) AS label, v.probability,
  CASE WHEN v.probability > 0.5 THEN 1 ELSE 0 END AS prediction
FROM test t LEFT JOIN votes v ON v.qid = t.order_id
