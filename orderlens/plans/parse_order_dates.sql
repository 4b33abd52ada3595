WITH {fact}
SELECT order_id, order_status, purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts,
  CAST((order_purchase_timestamp IS NOT NULL AND purchase_ts IS NULL)::INT
     + (order_approved_at IS NOT NULL AND approved_ts IS NULL)::INT
     + (order_delivered_carrier_date IS NOT NULL AND carrier_ts IS NULL)::INT
     + (order_delivered_customer_date IS NOT NULL AND delivered_ts IS NULL)::INT
     + (order_estimated_delivery_date IS NOT NULL AND estimated_ts IS NULL)::INT AS INTEGER) AS n_bad_dates
FROM parsed
