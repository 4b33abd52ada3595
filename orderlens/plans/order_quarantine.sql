WITH {fact},
q AS (
  SELECT order_id, order_status,
    CASE
      WHEN (order_purchase_timestamp IS NOT NULL AND purchase_ts IS NULL)
        OR (order_approved_at IS NOT NULL AND approved_ts IS NULL)
        OR (order_delivered_carrier_date IS NOT NULL AND carrier_ts IS NULL)
        OR (order_delivered_customer_date IS NOT NULL AND delivered_ts IS NULL)
        OR (order_estimated_delivery_date IS NOT NULL AND estimated_ts IS NULL) THEN 'bad_date'
      WHEN order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
        AND lower(trim(order_status)) IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved') THEN 'status_variant'
      WHEN delivered_ts < purchase_ts THEN 'delivered_before_purchase'
      WHEN order_status = 'delivered' AND delivered_ts IS NOT NULL AND estimated_ts IS NULL THEN 'missing_estimate'
    END AS reason
  FROM parsed
)
SELECT order_id, reason, order_status FROM q WHERE reason IS NOT NULL
