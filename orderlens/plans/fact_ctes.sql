-- Common table expressions that build the order fact from the raw tables.
-- Other reference queries start with these and read the final "fact".
parsed AS (
  SELECT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(trim(order_purchase_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
         THEN TRY_CAST(trim(order_purchase_timestamp) AS TIMESTAMP) END AS purchase_ts,
    CASE WHEN regexp_full_match(trim(order_approved_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
         THEN TRY_CAST(trim(order_approved_at) AS TIMESTAMP) END AS approved_ts,
    CASE WHEN regexp_full_match(trim(order_delivered_carrier_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
         THEN TRY_CAST(trim(order_delivered_carrier_date) AS TIMESTAMP) END AS carrier_ts,
    CASE WHEN regexp_full_match(trim(order_delivered_customer_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
         THEN TRY_CAST(trim(order_delivered_customer_date) AS TIMESTAMP) END AS delivered_ts,
    CASE WHEN regexp_full_match(trim(order_estimated_delivery_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
         THEN TRY_CAST(trim(order_estimated_delivery_date) AS TIMESTAMP) END AS estimated_ts,
    order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
    order_delivered_customer_date, order_estimated_delivery_date
  FROM shop_orders
),
delivered AS (
  SELECT order_id, customer_id, purchase_ts, delivered_ts, estimated_ts
  FROM parsed WHERE order_status = 'delivered' AND delivered_ts IS NOT NULL
),
review_rollup AS (
  SELECT order_id, round_even(avg(review_score)::DOUBLE, 0) AS review_score
  FROM order_reviews GROUP BY order_id
),
item_rollup AS (
  SELECT order_id,
    CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS price_total,
    CAST(coalesce(sum(freight_value), 0) AS DECIMAL(22,2)) AS freight_total,
    CAST(count(order_item_id) AS BIGINT) AS n_items,
    (min({'o': order_item_id, 'v': product_id}) FILTER (WHERE product_id IS NOT NULL)).v AS product_id
  FROM order_items GROUP BY order_id
),
payment_rollup AS (
  SELECT order_id,
    CAST(coalesce(sum(payment_value), 0) AS DECIMAL(22,2)) AS paid_total,
    max(payment_installments) AS installments,
    (min({'o': payment_sequential, 'v': payment_type}) FILTER (WHERE payment_type IS NOT NULL)).v AS payment_type
  FROM order_payments GROUP BY order_id
),
product_categories AS (
  SELECT p.product_id, coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category
  FROM products p LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
),
integrated AS (
  SELECT d.order_id, d.customer_id, b.customer_unique_id, b.customer_state,
    d.purchase_ts, d.delivered_ts, d.estimated_ts, r.review_score,
    i.price_total, i.freight_total, i.n_items, i.product_id,
    p.paid_total, p.installments, p.payment_type, pc.category,
    coalesce(sr.region, 'Other') AS region,
    CAST(floor((epoch_us(d.delivered_ts) - epoch_us(d.purchase_ts)) / 86400000000.0) AS BIGINT) AS delivery_days,
    CAST(floor((epoch_us(d.delivered_ts) - epoch_us(d.estimated_ts)) / 86400000000.0) AS BIGINT) AS delay_days
  FROM delivered d
  JOIN review_rollup r ON r.order_id = d.order_id
  JOIN item_rollup i ON i.order_id = d.order_id
  JOIN payment_rollup p ON p.order_id = d.order_id
  JOIN buyers b ON b.customer_id = d.customer_id
  LEFT JOIN product_categories pc ON pc.product_id = i.product_id
  LEFT JOIN state_regions sr ON sr.customer_state = b.customer_state
),
fact AS (
  SELECT order_id, customer_id, customer_unique_id, customer_state, purchase_ts, delivered_ts,
    estimated_ts, review_score, price_total, freight_total, n_items, product_id, paid_total,
    installments, payment_type, category, delivery_days, delay_days,
    CASE WHEN delay_days > 0 THEN 1 ELSE 0 END AS is_late,
    CASE WHEN review_score >= 4 THEN 1 ELSE 0 END AS is_satisfied,
    CASE WHEN installments > 1 THEN 1 ELSE 0 END AS is_installment,
    region
  FROM integrated
  WHERE delivery_days IS NOT NULL AND delay_days IS NOT NULL AND price_total IS NOT NULL
    AND delivery_days >= 0
)
