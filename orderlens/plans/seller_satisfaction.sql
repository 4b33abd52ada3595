WITH {fact},
per_order AS (
  SELECT seller_id, order_id, count(*) AS item_rows FROM order_items
  WHERE seller_id IS NOT NULL GROUP BY seller_id, order_id
)
SELECT p.seller_id, CAST(count(*) AS BIGINT) AS n_orders, CAST(sum(p.item_rows) AS BIGINT) AS n_items,
  avg(f.review_score) AS avg_score, 100.0 * avg(f.is_satisfied) AS satisfied_pct, 100.0 * avg(f.is_late) AS late_pct
FROM per_order p JOIN fact f ON f.order_id = p.order_id
GROUP BY p.seller_id
