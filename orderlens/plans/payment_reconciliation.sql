WITH items AS (
  SELECT order_id, sum(price + coalesce(freight_value, 0)) AS charged, bool_or(freight_value IS NULL) AS missing
  FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items) GROUP BY order_id
),
payments AS (
  SELECT order_id, sum(payment_value) AS paid
  FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) GROUP BY order_id
),
compared AS (
  SELECT coalesce(i.order_id, p.order_id) AS order_id, coalesce(charged, 0) AS charged, coalesce(paid, 0) AS paid,
    CASE WHEN p.order_id IS NULL THEN 'no_payment' WHEN i.order_id IS NULL THEN 'no_items'
         WHEN missing THEN 'missing_freight' WHEN paid < charged THEN 'underpaid' ELSE 'overpaid' END AS reason
  FROM items i FULL JOIN payments p ON i.order_id = p.order_id
)
SELECT order_id, charged, paid, paid - charged AS difference, reason FROM compared WHERE paid <> charged
