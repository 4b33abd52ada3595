WITH {fact}
SELECT customer_unique_id,
  CAST(floor((epoch_us((SELECT max(purchase_ts) FROM fact)) - epoch_us(max(purchase_ts))) / 86400000000.0) AS BIGINT) AS recency,
  CAST(count(*) AS BIGINT) AS frequency,
  CAST(sum(price_total) AS DECIMAL(32,2)) AS monetary
FROM fact GROUP BY customer_unique_id
